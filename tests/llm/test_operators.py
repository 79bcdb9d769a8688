"""The operators against brute-force versions on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_copies
from ledgerline.llm import near_copies, passages, words
from ledgerline.llm.chat import format_conversations, loss_text, read_turns, training_text
from ledgerline.llm.components import connected_components
from ledgerline.llm.exact_copies import group_exact_copies
from ledgerline.llm.language_model import CONTEXT, END, LogBilinearModel, score_texts, with_starts
from ledgerline.llm.languages import identify_languages
from ledgerline.llm.letters import remainder
from ledgerline.llm.mixing import mix_sources, training_order
from ledgerline.llm.near_copies import group_near_copies, run_lengths
from ledgerline.llm.overlaps import mark_overlaps
from ledgerline.llm.passages import remove_repeated_passages
from ledgerline.llm.token_files import PieceEncoder, read_token_files, write_token_files
from ledgerline.llm.toxicity import score_toxicity
from ledgerline.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, score string, size int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, null, empty and long texts, a repeated row and clashing column names."""
    base, part = prose(1, 200), prose(2, 60)
    texts = [base, base.upper(), base + " more", prose(3, 90) + " " + part, part + " " + prose(4, 90), None, "", " \t\n",
             "one", "one two", prose(5, 30_000), part + " x " + part, "Ünï çödé " * 40]
    rows = [(i, t, "aa" if i % 2 else None, ("s1", "s2", None)[i % 3], "old", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_turns_read_back_and_control_text_stays_text(spark):
    # turns made up to look like control text
    rows = [(1, 0, "user", "<|end|>"), (1, 1, "user", "a\\<|next|>"), (1, 2, "assistant", "x\\"), (1, 3, "assistant", None),
            (1, 4, None, "<"), (None, 0, "assistant", "|>")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r[0]: r for r in out.select("conv_id", read_turns(training_text("segments")), loss_text("segments")).collect()}
    assert [tuple(t) for t in got[1][1]] == [(r or "", t or "") for c, _, r, t in rows if c]
    assert got[1][2] == "x\\" and got[None][2] == "|>"


def test_exact_copies(docs, none):
    rows = docs.collect()
    for r in group_exact_copies(docs).collect():
        same = [x.doc_id for x in rows if any(lowered(x.text) == lowered(y.text) for y in rows if y.doc_id == r.doc_id)]
        assert (r.group_size, r.keep_id) == (len(same), max((i for i in same if i is not None), default=None))
    assert group_exact_copies(none).count() == 0


def test_near_copies(docs, none):
    got = {r.doc_id: r for r in group_near_copies(docs, 0.85).collect()}
    assert {i: got[i].component_id for i in range(13)} == {**{i: i for i in range(13)}, 1: 0, 2: 0}
    assert got[5].n_shingles == got[7].n_shingles == 0 and got[9].n_shingles == 1
    assert group_near_copies(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


@pytest.mark.parametrize("block_windows", [1, 1000])
def test_overlaps_in_one_and_many_blocks(spark, docs, none, block_windows):
    part = prose(2, 60).split()
    items = spark.createDataFrame([(1, " ".join(part[:12])), (2, "one two"), (3, None), (4, prose(9, 20))], "item_id long, text string")
    found = mark_overlaps(docs, items, block_windows=block_windows)
    got = {r.doc_id: ([tuple(s) for s in r.hit_spans], r.item_ids) for r in found.collect()}
    assert got[3] == ([(90, 102)], ["1"]) and got[11] == ([(0, 12), (61, 73)], ["1"]) and got[9] == ([(0, 2)], ["2"])
    assert got[0] == got[5] == got[6] == ([], [])
    assert mark_overlaps(none, items).count() == 0 and mark_overlaps(docs, items.limit(0)).count() == docs.count()


@pytest.mark.parametrize("crowd", [20_000, 0, 2])
def test_repeated_passages(docs, none, monkeypatch, crowd):
    """Whether anchors are compared in one task, window by window in many, or some in each way."""
    monkeypatch.setattr(passages, "CROWD", crowd)
    got = sorted(((r.doc_id, bytes(r.kept_text)) for r in remove_repeated_passages(docs).filter("doc_id is not null").collect()))
    seen, want = set(), []
    for i, text in sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect() if r.doc_id is not None):
        gone = bytearray(len(text))
        for p in range(len(text) - 99):
            if text[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(text[p : p + 100])
        want.append((i, bytes(c for c, g in zip(text, gone) if not g)))
    assert got == sorted(want)
    assert remove_repeated_passages(none).count() == 0


def test_token_files_round_trip(spark, docs, none):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    write_token_files(docs, folder := work_dir(spark, "tokens"), model, 2)
    encode, at = Tokenizer.from_str(model), 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in read_token_files(spark, folder).orderBy("start").collect():
        ids = [int.from_bytes(r.ids[k : k + 4], "little") for k in range(0, len(r.ids), 4)]
        assert ids == [*encode.encode(texts[r.doc_id], add_special_tokens=False).ids, 2] and r.start == at
        at += len(ids)
    write_token_files(none, folder := work_dir(spark, "tokens"), model, 2)
    assert read_token_files(spark, folder).count() == 0


@pytest.fixture(scope="module")
def word_model() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_of_odd_letters_equal_the_tokenizer(word_model):
    """Texts made up of letters that change when lower-cased or composed, closing marks and control text."""
    encoder, rng = PieceEncoder(word_model), random.Random(8)
    parts = [*"aHzS'.,!?-<|>09 \n\x1c\xa0\0éßİΣςЖא²…中한", "\u0301", "\u0331", "\u2003", "'ll", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["İ.", "H\u0331.", None, "", *("".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(5000))]
    ids, counts = encoder(pa.array(texts), 2)
    want = [[*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == [i for w in want for i in w]


def test_known_words_are_not_encoded_again(word_model):
    """Words that return after many batches of other known words, all within the room for kept ids."""
    encoder = PieceEncoder(word_model, room=1 << 20)
    rare, common = pa.array([prose(11, 1000)]), pa.array([prose(12, 1000)])
    first = encoder(rare, 2)[0].tolist()
    for _ in range(50):
        encoder(common, 2)
    encoder.tokenizer = None
    assert encoder(rare, 2)[0].tolist() == first


def test_mix_reaches_targets(spark, none):
    rows = [(i, prose(i, 20 + i % 30), None, ("a", "b", "c", None)[min(i % 8, 3)], None, None) for i in range(800)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA))
    for r in mixed.groupBy("source").agg({"target": "max", "source_size": "max"}).collect():
        taken = sum(x.size * x.copies for x in mixed.collect() if x.source == r.source)
        assert abs(taken - r["max(target)"]) <= 50 and taken <= 3 * r["max(source_size)"]
    places = [r.position for r in training_order(mixed).collect()]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1
    assert mix_sources(none).count() == 0


def test_models_on_held_out_rows(spark, docs, none):
    rng = random.Random(5)
    letters = {"xx": "abcde", "yy": "vwxyz"}
    rows = []
    for i in range(400):
        lang = ("xx", "yy")[i % 2]
        words = ["".join(rng.choices(letters[lang], k=4)) for _ in range(30)]
        rows.append((i, " ".join(words + ["zonk"] * (2 * (i % 4 == 0))), lang, None, None, None))
    made = spark.createDataFrame(rows, SCHEMA)
    known = made.filter(remainder("doc_id", 4) != 2)
    found = identify_languages(made, known.selectExpr("doc_id", "lang label")).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 396
    toxic = known.selectExpr("doc_id", "int(doc_id % 4 = 0) label")
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in score_toxicity(made, toxic).collect()) >= 380
    scored = score_texts(made, remainder("doc_id", 7) == 2).filter("held_out").collect()
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    odd = {r.doc_id: r for r in identify_languages(docs, known.selectExpr("doc_id", "lang label")).collect()}
    assert odd[5].lang_pred == odd[7].lang_pred == "und" and odd[5].rejected
    assert score_texts(docs, remainder("doc_id", 7) == 2).count() == docs.count()
    assert score_toxicity(none, toxic.limit(0)).count() == 0 and score_texts(none, remainder("doc_id", 7) == 2).count() == 0


def test_language_model_learns_from_every_text(spark):
    """Only one of 6,000 texts shows that two words take turns."""
    turns = random.Random(3).choices(["ping", "pong"], k=200)
    texts = ["ping pong " * 100, " ".join(turns), *["some other words"] * 6000, "ping pong " * 20000]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(made, F.col("doc_id") < 2).filter("held_out").collect()}
    assert found[0] > found[1] + 20


def test_word_probabilities_in_small_steps():
    """All words that can come next share a probability of one; many words take little memory at a time."""
    rng = np.random.default_rng(1)
    model = LogBilinearModel(np.full(END + 1, 1 / (END + 1)))
    for table in model.tables():
        table += rng.normal(0, 0.3, table.shape)
    before = np.tile(rng.integers(0, END, CONTEXT), (END + 1, 1))
    tokens = np.concatenate([before, np.arange(END + 1)[:, None]], axis=1).ravel()
    found = 10 ** model.log10(tokens, np.arange(CONTEXT, len(tokens), CONTEXT + 1))
    assert abs(found.sum() - 1) < 1e-5 and found.max() > 2 * found.min()
    tokens, at = with_starts(rng.integers(0, END, 20000), np.array([0, 20000]))
    tracemalloc.start()
    model.log10(tokens, at)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 << 20


def test_words_of_large_batches_take_little_memory(monkeypatch):
    """A task finds the words of a batch slice by slice, in a few times the bytes of one slice."""
    monkeypatch.setattr(words, "POWER", {})
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 100] * 4000})
    n_words = 0
    tracemalloc.start()
    for part in words.slices(iter([batch]), "text"):
        n_words += len(words.find_words(*words.text_bytes(part.column("text")), words.SPACED)[2])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_words == 2_000_000 and peak < 32 << 20


def test_short_near_copies_at_the_similarity_asked_for(spark):
    """Texts of four and five shingles that share four."""
    texts = [prose(i, 9) for i in range(40)]
    rows = [(2 * i + k, t if k else t.rsplit(" ", 1)[0]) for i, t in enumerate(texts) for k in (0, 1)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.component_id == r.doc_id // 2 * 2 for r in group_near_copies(made, similarity=0.8).collect())
    assert run_lengths(0.8) == [(4, 13, None), (3, 5, 15), (2, 4, 5)] and run_lengths(0.85) == [(4, 7, None), (3, 6, 7)]


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    text = prose(1, 49)  # 45 shingles, of which the shorter text has 37
    made = spark.createDataFrame([(1, text), (2, " ".join(text.split()[:41]))], "doc_id long, text string")
    assert [r.doc_id for r in keep_one_of_near_copies(spark, made, "").collect()] == [1]


def edited(words: list[str], rng: random.Random, changes: int) -> list[str]:
    """The same words with some replaced, at least five words apart from each other."""
    words = list(words)
    for place in rng.sample(range(len(words) // 5), changes):
        words[5 * place + 2] = prose(rng.random(), 1) + "x"
    return words


@pytest.mark.parametrize("block", [20_000, 2])
def test_chains_of_near_copies_equal_an_exact_join(spark, monkeypatch, block):
    """Texts whose neighbours only are similar enough, with the weakest link in the middle."""
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng, texts = random.Random(11), []
    for group in range(200 if block > 2 else 40):
        chain = [prose(group, 400).split()]
        for changes in (3, 6, 3):
            chain.append(edited(chain[-1], rng, changes))
        texts += [" ".join(words) for words in chain]
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i // 4 * 4, i):  # texts of different groups share next to nothing
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert len(set(root)) < len(texts) / 3
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in group_near_copies(made, 0.85).collect()} == dict(enumerate(root))

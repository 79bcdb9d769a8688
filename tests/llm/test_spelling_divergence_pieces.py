"""Spelling variants, source divergence and SentencePiece ids against brute-force versions on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import divergence
from ledgerline.llm.divergence import merge_runs, source_divergence
from ledgerline.llm.pieces import decode_pieces, encode_pieces
from ledgerline.llm.spelling import group_spellings

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spellings(texts: list[str | None]) -> dict[str, tuple]:
    """Form, root, count, near words and the form's count of every frequent word."""
    n = Counter(w.translate(UPPER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    n = {w: k for w, k in n.items() if k >= 5}
    patterns = defaultdict(set)
    for w in n:
        for i in range(len(w) + 1):
            patterns[w[:i] + "\0" + w[i:]].add(w)  # one letter more in the other word
            if i < len(w):
                patterns[w[:i] + "\0" + w[i + 1 :]].add(w)
    near = defaultdict(set)
    for alike in patterns.values():
        for a in alike:
            near[a] |= alike - {a}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    root = {}
    for w in n:
        at = w
        while form[at]:
            at = form[at]
        root[w] = at
    return {w: (form[w], root[w], n[w], len(near[w]), n.get(form[w])) for w in n}


def test_spelling_variants(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(150)] + ["x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149]
    texts = [" ".join([w.upper() if k % 3 else w] * rng.choice([3, 5, 6, 30, 160, 900])) + " short" for k, w in enumerate(words)]
    texts += ["candlexy " * 5, "candlex " * 30, "candle " * 160, None, "", " \n", texts[0], "1234567 ×÷×÷×÷ " * 6]
    made = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(made).collect()}
    assert got == spellings(texts)
    assert any(root != form for form, root, *_ in got.values() if form)  # forms of forms occur
    assert group_spellings(made.limit(0)).count() == 0


def divergences(rows: list[tuple], least_docs: int = 10) -> set[tuple]:
    """All rows of the audit from (text, lang, source)."""
    count, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "" for a in r) for r in rows):
        terms = [t.translate(UPPER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        count[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]

        def parts(counts: Counter) -> list[int]:
            total = sum(counts[t] for t in kept)
            return [1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept]

        p = {s: parts(count[lang, s]) for s in sources}
        q = parts(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((a - b) ** 2 // (a + b) for a, b in zip(p[s], p[o])), o) for o in sources - {s}]
            terms = [(-((a - b) ** 2 // (a + b)), t) for t, a, b in zip(kept, p[s], q) if count[lang, s][t] and a > b]
            out |= {(lang, s, "pair", item, -v, k) for k, (v, item) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", item, -v, k) for k, (v, item) in enumerate(sorted(terms)[:10], 1)}
    return out


def documents(n: int) -> list[tuple]:
    rng = random.Random(8)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 3))) for _ in range(60)]
    rows = [(" ".join(rng.choices(words[k % 5 * 5 :], k=30)) + ". A,B", ("en", "de", None)[k % 3], "sab"[: k % 4] or None) for k in range(n)]
    return [*rows, rows[0], rows[0], (None, "en", "bare"), ("", "fr", "alone"), ("rare", "fr", None), (" 12 \n", None, "ä")]


def test_source_divergence(spark):
    rows = documents(300)
    made = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(5)
    got = [tuple(r) for r in source_divergence(made).collect()]
    assert set(got) == divergences(rows) and len(got) == len(set(got))
    assert source_divergence(made.limit(0)).count() == 0


def test_source_divergence_from_many_small_runs(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 40)
    monkeypatch.setattr(divergence, "CHUNK", 7)
    rows = documents(200)
    monkeypatch.setattr(divergence, "slices", lambda batches, text: (b.slice(k, 9) for b in batches for k in range(0, b.num_rows, 9)))
    made = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    assert {tuple(r) for r in source_divergence(made).collect()} == divergences(rows)


def test_runs_are_merged_in_order():
    rng = random.Random(2)
    runs = [sorted((rng.choice("abcdefg"), k) for k in range(rng.randint(1, 9))) for _ in range(20)]
    chunks = sorted((r[0][0], k) for k, r in enumerate(runs))
    assert [p[0] for p in merge_runs((first, iter(runs[k])) for first, k in chunks)] == sorted(p[0] for r in runs for p in r)


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_pieces_equal_the_library(spark, model):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(6)
    texts = [None, "", " ", "▁ a▁b", "\0\n\t", "ab" * 2000, " " * 2000 + "x", "hehe" * 70, "你好" * 400, "é ﬁ \U0001f642 <s></s> <0x0A>"]
    texts += ["".join(rng.choices(" abehtxé\n你▁", k=rng.randint(0, 300))) for _ in range(500)]
    made = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_proto=model)
    encoded = encode_pieces(made, model)
    for r in decode_pieces(encoded, model).collect():
        want = library.encode(r.text or "", add_eos=True)
        assert r.ids == want and r.decoded == library.decode(want)
    assert encode_pieces(made.limit(0), model).count() == 0


def test_other_models_are_refused(model):
    from ledgerline.llm.pieces import PieceEncoder

    with pytest.raises(ValueError, match="plain normalisation"):  # the model without its leading space
        PieceEncoder(model.replace(b"identity\x12\x00\x18\x01", b"identity\x12\x00\x18\x00"))

"""Log-probabilities of whole texts under a log-bilinear neural language model.

The model predicts the next word from the ``CONTEXT`` words before it.  Each place
has weights that scale the embeddings of the word standing there; their sum is
compared with every output embedding.  Outputs are the ``TOP`` most frequent words,
the end of a text, and groups of all other words by their last two letters, few
enough that batched matrix products normalise every single prediction.  Within a
group a word has its share of the smoothed counts.

Training uses noise-contrastive estimation on all training texts.  They are
dealt to ``ROUNDS`` rounds, in each of which every task takes small steps through its
texts from the same weights; the mean of the tasks' weights starts the next round.  Counts cover all training texts: the ``SHARED`` most frequent words are sent to all tasks,
rarer ones, none of which is frequent, are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.letters import restored
from ledgerline.llm.words import LOWER, SPACED, find_words, run_hashes, slices, text_bytes
from ledgerline.sources.writers import write_and_reload

TOP, GROUPS, SHARED = 191, 64, 1 << 16
END = TOP + GROUPS
CONTEXT, WIDTH, NOISE, DRAWN = 8, 32, 10, 64
"""Each word is told from ``NOISE`` noise words; a step draws ``DRAWN`` for all its words, which count by that share."""
ROUNDS, TASK_TOKENS, SUMS = 4, 1 << 21, 16
TINY = np.float32(1e-30)


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and spelling group of every word, and the offsets of each text's words."""
    data, offsets = text_bytes(column)
    start, end, hashes, words = find_words(data, offsets, SPACED)
    last = LOWER[data[end - 1]].astype(np.uint64) if len(end) else hashes
    before = np.where(end - start > 1, LOWER[data[np.maximum(end - 2, 0)]], 0).astype(np.uint64) if len(end) else hashes
    group = run_hashes(last * np.uint64(256) + before, 1) % np.uint64(GROUPS)
    return hashes.view(np.int64), group.astype(np.int64), words


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``spelling`` group and count ``n`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, group, _ = text_words(batch.column("text"))
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(group[at]), pa.array(n)], names=["word", "spelling", "n"])

    found = texts.select("text").mapInArrow(count, "word long, spelling long, n long")
    return found.groupBy("word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"))


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in a sorted table and whether they are there."""
    at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return at, table[at] == values if len(table) else np.zeros(len(values), bool)


def sums_by_token(tokens: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` for every output number."""
    width = values.shape[1]
    cells = (tokens[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, values.ravel(), (END + 1) * width).reshape(-1, width).astype(np.float32)


class LogBilinearModel:
    """Embeddings and place weights trained on sequences of output numbers.

    ``share`` is each output's share of the training tokens.
    """

    def __init__(self, share: np.ndarray) -> None:
        rng, n = np.random.default_rng(7), END + 1
        self.share = share
        self.inputs, self.outputs = (rng.normal(0, 0.1, (n, WIDTH)).astype(np.float32) for _ in range(2))
        self.places = np.full((CONTEXT, WIDTH), 1 / CONTEXT, np.float32)
        self.bias = np.log(share).astype(np.float32)[:, None]
        self.speeds = [np.full(t.shape, 1e-8, np.float32) for t in self.tables()]

    def tables(self) -> list[np.ndarray]:
        return [self.inputs, self.outputs, self.places, self.bias]

    def state(self) -> np.ndarray:
        """All weights and the speeds of their training in one array."""
        return np.concatenate([t.ravel() for t in self.tables() + self.speeds])

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for table in self.tables() + self.speeds:
            table[:] = state[at : at + table.size].reshape(table.shape)
            at += table.size

    def learn(self, tokens: np.ndarray, inside: np.ndarray, rng: np.random.Generator, batch: int = 1024, rate: float = 0.1) -> None:
        """Steps through texts that each have ``CONTEXT`` ends before them; ``inside`` is false for those."""
        noise_log = np.log(NOISE * self.share).astype(np.float32)
        edges = np.cumsum(self.share)
        for at in range(CONTEXT, len(tokens), batch):
            real = np.flatnonzero(inside[at : at + batch])
            if not len(real):
                continue
            n = min(batch, len(tokens) - at)
            before, words = (t.astype(np.intp) for t in (tokens[at - CONTEXT : at + n - 1], tokens[at : at + n][real]))
            expected = expectations(self.inputs * self.places[:, None], before, real)
            noise = np.searchsorted(edges, (np.arange(DRAWN) + rng.random()) / DRAWN).clip(0, END)  # evenly over the shares
            followed, drawn = self.outputs.take(words, axis=0), self.outputs[noise]
            score = np.einsum("bd,bd->b", followed, expected) + self.bias[words, 0] - noise_log[words]
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - 1)[:, None]
            wrong = expected @ -drawn.T
            wrong += noise_log[noise] - self.bias[noise, 0]
            np.exp(np.minimum(wrong, 30, out=wrong), out=wrong)
            wrong += 1
            np.divide(np.float32(NOISE / DRAWN), wrong, out=wrong)
            followed *= error
            followed += wrong @ drawn
            back = np.zeros((n, WIDTH), np.float32)
            back[real] = followed
            embedded = self.inputs.take(before, axis=0)
            spread, part = np.zeros_like(embedded), np.empty_like(back)
            for k in range(CONTEXT):
                spread[k : k + n] += np.multiply(back, self.places[k], out=part)
            met = np.concatenate([words, noise])
            slopes = [
                sums_by_token(before, spread),
                sums_by_token(met, np.concatenate([error * expected, wrong.T @ expected])),
                np.stack([np.einsum("bd,bd->d", back, embedded[k : k + n]) for k in range(CONTEXT)]),
                sums_by_token(met, np.concatenate([error, wrong.sum(axis=0)[:, None]]))]
            for table, speed, change in zip(self.tables(), self.speeds, slopes):
                change /= np.float32(len(real))
                speed += change * change
                change *= np.float32(rate)
                change /= np.sqrt(speed)
                table -= change

    def log10(self, tokens: np.ndarray, at: np.ndarray, batch: int = 1024) -> np.ndarray:
        """Normalised log-probability of the tokens ``at`` these places, each of which has ``CONTEXT`` tokens before it."""
        out, turned = np.zeros(len(at)), np.ascontiguousarray(self.outputs.T)
        placed, odds = self.inputs * self.places[:, None], np.exp(self.bias[:, 0])
        for first in range(0, len(at), batch):
            here = at[first : first + batch]
            score, some = expectations(placed, tokens, here - CONTEXT) @ turned, tokens[here]
            found = score[np.arange(len(here)), some] + self.bias[some, 0]
            out[first : first + batch] = found - np.log(np.exp(score, out=score) @ odds + TINY)
        return out / np.log(10)


def expectations(placed: np.ndarray, tokens: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The embedding predicted by the ``CONTEXT`` tokens from each ``start`` on.

    ``placed`` holds what every token adds to it at each place.
    """
    out = placed[0].take(tokens[start], axis=0)
    for k in range(1, CONTEXT):
        out += placed[k].take(tokens[start + k], axis=0)
    return out


def with_starts(tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens with ``CONTEXT`` ends before each text, and where the texts' own tokens stand among them."""
    place = np.arange(len(tokens)) + np.repeat(np.arange(1, len(ends)) * CONTEXT, np.diff(ends))
    out = np.full(len(tokens) + (len(ends) - 1) * CONTEXT, END, tokens.dtype)
    out[place] = tokens
    return out, place


def output_tokens(column: pa.Array, top: np.ndarray) -> tuple:
    """Output number of every word and text end, with the words' hashes, groups and place among the tokens."""
    hashes, group, words = text_words(column)
    order = np.argsort(top)
    at, known = find(top[order], hashes)
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(column)), np.diff(words))
    tokens = np.full(len(hashes) + len(column), END, np.int64)
    tokens[place] = np.where(known, order[at] if len(top) else 0, TOP + group)
    return tokens, hashes, group, known, words, place


def train_model(texts: DataFrame, top: np.ndarray, share: np.ndarray, n_tokens: int) -> LogBilinearModel:
    """A model that has met every text once."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, _, _, _, words, _ = output_tokens(batch.column("text"), top)
            ends = (words + np.arange(len(words))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(tokens.astype(np.uint8))])],
                names=["tokens"])

    # dealt out evenly, so that every task meets texts from the whole corpus
    dealt = texts.select("text").mapInArrow(number, "tokens binary").repartition(max(1, n_tokens // TASK_TOKENS))
    dealt = write_and_reload(dealt.withColumn("round", F.monotonically_increasing_id() % ROUNDS), "training_tokens")
    model = LogBilinearModel(share)
    for step in range(ROUNDS):
        start = texts.sparkSession.sparkContext.broadcast(model.state())

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, rng = None, 0, np.random.default_rng(step)
            for batch in slices(batches, "tokens"):
                if own is None:
                    own = LogBilinearModel(share)
                    own.restore(start.value)
                data, ends = text_bytes(batch.column("tokens"))
                tokens, place = with_starts(data, ends)
                inside = np.zeros(len(tokens), bool)
                inside[place] = True
                own.learn(tokens, inside, rng)
                seen += len(data)
            if seen:
                yield weighed(own.state().astype(np.float64) * seen, seen)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = 0, 0
            for batch in batches:
                for state, n in zip(batch.column("state"), batch.column("seen")):
                    total, seen = total + np.frombuffer(state.as_buffer()), seen + n.as_py()
            if seen:
                yield weighed(total, seen)

        def weighed(state: np.ndarray, seen: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([state.tobytes()], pa.binary()), pa.array([seen], pa.int64())], names=["state", "seen"])

        kind = "state binary, seen long"
        met = dealt.filter(F.col("round") == step).select("tokens")
        found = met.mapInArrow(learn, kind).repartition(SUMS).mapInArrow(add, kind).collect()
        if found:  # a few texts may leave a round empty
            model.restore(sum(np.frombuffer(r["state"]) for r in found) / sum(r["seen"] for r in found))
    return model


def score_texts(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Words are runs of anything but ASCII white space, A-Z lower-cased; every text
    ends with one more token.  Counts and neural weights come from all rows that
    aren't ``held_out``.  ``base_score`` is the log10 probability under add-one
    smoothed word counts, ``score`` under the model.

    Null and empty texts consist of their end.  Repeated rows are scored and counted
    one by one.  Without training rows both scores are those of the counts.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", held_out.alias("held_out"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    train = rows.filter(~F.col("held_out"))
    counts = write_and_reload(count_words(train), "word_counts")
    n_docs = train.count()
    sizes = counts.groupBy("spelling").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    total = sum(r["n"] for r in sizes) + n_docs
    smoothed = total + sum(r["kinds"] for r in sizes) + bool(n_docs) + 1
    head = counts.orderBy(F.desc("n"), "word").limit(SHARED).collect()
    words, times = (np.array([r[c] for r in head], np.int64) for c in ("word", "n"))
    order = np.argsort(words)
    mass = np.ones(GROUPS)  # one more for all words that never occurred
    for r in sizes:
        mass[r["spelling"]] += r["n"] + r["kinds"]
    for r in head[:TOP]:
        mass[r["spelling"]] -= r["n"] + 1
    top = words[:TOP]
    outputs = np.ones(END + 1)
    outputs[: len(top)] += times[:TOP]
    for r in sizes:
        outputs[TOP + r["spelling"]] += r["n"]
    for r in head[:TOP]:
        outputs[TOP + r["spelling"]] -= r["n"]
    outputs[END] += n_docs
    model = train_model(train, top, outputs / outputs.sum(), total) if n_docs else None
    shared = spark.sparkContext.broadcast({
        "top": top, "words": words[order], "log": np.log10(times[order] + 1), "mass": np.log10(mass),
        "model": model and vars(model)})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        model = known["model"] and restored(LogBilinearModel, known["model"])
        for batch in slices(batches, "text", 1 << 20):
            tokens, hashes, group, is_top, words, _ = output_tokens(batch.column("text"), known["top"])
            ends = words + np.arange(len(words))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words))
            at, frequent = find(known["words"], hashes)
            log = np.where(frequent, known["log"][at], 0.0) if len(known["words"]) else np.zeros(len(hashes))
            inside = np.where(is_top, 0.0, log - known["mass"][group])
            tail = hashes[~frequent]
            offsets = np.searchsorted(np.flatnonzero(~frequent), words).astype(np.int32)
            neural = np.zeros(batch.num_rows)
            if model:
                neural = np.add.reduceat(model.log10(*with_starts(tokens, ends)), ends[:-1])

            def per(values: np.ndarray) -> np.ndarray:
                return np.bincount(doc, values, len(words) - 1)

            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(ends)),
                 pa.array(per(frequent).astype(np.int64)), pa.array(per(log)), pa.array(neural + per(inside)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(tail))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_frequent", "frequent_log", "neural_log", "tail"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_frequent long, frequent_log double, "
               "neural_log double, tail array<long>")
    scored = write_and_reload(scored, "scored_texts")
    rare = scored.select("row", F.explode("tail").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    base = F.col("frequent_log") + rare_log + float(np.log10(n_docs + 1)) - F.col("n_tokens") * float(np.log10(smoothed))
    return scored.drop("tail").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(n_docs > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("neural_log") + rare_log if n_docs else base).alias("score"))

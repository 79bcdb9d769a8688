"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its letter n-grams, hashed into a
fixed table; a linear softmax on top names the language.  Both are trained
together by stochastic gradient descent.  Because all of it is linear, table and
weights multiply into one score per slot and language before texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.llm.letters import gram_slots, labelled_sample, letter_bytes, restored, sums
from ledgerline.llm.words import other_columns, slices

BITS, LONGEST, WIDTH = 13, 4, 16
UNKNOWN = "und"


def averaged_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text's n-grams and each one's share of them."""
    letters, first, last = letter_bytes(pa.array([text], pa.string()))
    grams = np.concatenate([slots[first[0] : last[0]] for slots in gram_slots(letters, LONGEST, BITS)[1:]])
    slots, times = np.unique(grams, return_counts=True)
    return slots.astype(np.uint16), (times / max(1, len(grams))).astype(np.float32)


def dense(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A few texts as rows with a column for each slot."""
    out = np.zeros((len(rows), 1 << BITS), np.float32)
    for row, (slots, shares) in zip(out, rows):
        row[slots] = shares
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def extract(text: str, rng: np.random.Generator) -> str:
    """A few consecutive words, so that short texts are learnt too."""
    words = text.split()
    at = int(rng.integers(max(1, len(words) - 4)))
    return " ".join(words[at : at + int(rng.integers(1, 16))])


class LanguageModel:
    """``scores`` per slot and language, ``bias``, ``heat`` that makes probabilities honest, ``least`` that is accepted."""

    def __init__(self, texts: list[str], langs: list[str], epochs: int = 12, batch: int = 32, rate: float = 20.0) -> None:
        rng = np.random.default_rng(3)
        self.langs = sorted(set(langs))
        truth = np.searchsorted(self.langs, langs)
        held = np.arange(len(texts)) % 5 == 0  # for calibration
        x, y = [averaged_grams(t) for t in (*texts, *(extract(t, rng) for t in texts))], np.tile(truth, 2)
        learnt, tried = np.flatnonzero(~np.tile(held, 2)), np.flatnonzero(np.tile(held, 2))
        table = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
        weight, bias = rng.normal(0, 0.1, (WIDTH, len(self.langs))).astype(np.float32), np.zeros(len(self.langs), np.float32)
        for epoch in range(epochs):
            order, step = rng.permutation(learnt), rate * (1 - epoch / epochs)
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                share = dense([x[i] for i in some])
                mean = share @ table
                error = softmax(mean @ weight + bias)
                error[np.arange(len(some)), y[some]] -= 1
                error /= len(some)
                slots = np.flatnonzero(share.any(axis=0))
                table[slots] -= step * (share[:, slots].T @ (error @ weight.T))
                weight -= step * 0.05 * (mean.T @ error)
                bias -= step * 0.01 * error.sum(axis=0)
        self.scores, self.bias = table @ weight, bias
        raw, y = np.stack([x[i][1] @ self.scores[x[i][0]] for i in tried]) + bias, y[tried]
        loss = {t: -np.log(softmax(raw / t)[np.arange(len(y)), y] + 1e-12).mean() for t in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)}
        self.heat = min(loss, key=loss.get)
        sure = softmax(raw[: held.sum()] / self.heat).max(axis=1)
        self.least = float(np.quantile(sure, 0.001))  # all but one in a thousand texts like those learnt are accepted


def identify_languages(
    docs: DataFrame, labels: DataFrame, text: str = "text", per_language: int = 700, carry: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``rejected`` to each document.

    The model learns from about ``per_language`` documents for each language in
    ``labels`` (doc_id, label).  Null texts and texts without a letter are
    ``und`` with score 0.  They are rejected, and so are texts whose probability
    is below the calibrated limit.  Without any label all texts are ``und``.
    Repeated rows get equal results.
    ``carry`` names the columns to return (all by default); namesakes of the new
    columns are replaced.
    """
    new = ["lang_pred", "score", "rejected"]
    kept = [c for c in (carry or docs.columns) if c in other_columns(docs, new)]
    texts, langs, _ = labelled_sample(docs.withColumnRenamed(text, "text"), labels, per_language)
    shared = docs.sparkSession.sparkContext.broadcast(vars(LanguageModel(texts, langs)) if texts else None)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = restored(LanguageModel, shared.value) if shared.value else None
        for batch in slices(batches, text, 1 << 18):
            column = batch.column(text).fill_null("")
            lettered = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
            names, score = np.full(len(column), UNKNOWN, dtype=object), np.zeros(len(column))
            least = 0.0
            if model is not None:
                letters, first, last = letter_bytes(column)
                total = sum(sums(model.scores[s], first, last) for s in gram_slots(letters, LONGEST, BITS)[1:])
                mean = total / np.maximum(last - first, 1)[:, None] / (LONGEST - 1)
                share = softmax((mean + model.bias) / model.heat)
                names = np.where(lettered, np.array(model.langs, dtype=object)[share.argmax(axis=1)], UNKNOWN)
                score, least = np.where(lettered, share.max(axis=1), 0.0), model.least
            rejected = (names == UNKNOWN) | (score < least)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                names=kept + new)

    fields = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept),
                        "lang_pred string", "score double", "rejected boolean"])
    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(identify, fields)

"""Toxicity from two Kneser-Ney letter models, one of toxic and one of ordinary texts.

Both models predict the next letter from the ``ORDER - 1`` before it with their
own discounted counts.  What a class has rarely or never seen falls back on
shorter contexts, whose continuation counts both classes share, so unusual but
harmless words cost both the same.

Most words of a toxic text are ordinary, so a text is compared word by word: the
toxic side takes ``TOXIC_SHARE`` of its words from the toxic model and the others
from the ordinary one.  The difference of the two log-likelihoods per word is the
raw score; a logistic curve fitted on held-back texts turns it into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.letters import gram_slots, labelled_sample, letter_bytes, restored, sums
from ledgerline.llm.words import other_columns, slices

ORDER, BITS, DISCOUNT = 4, 20, 0.75
TOXIC_SHARE = 0.003
PIECE = 100
"""Texts whose letters the trainer holds at a time."""


def discounted(slot: np.ndarray, context: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tables of discounted probabilities by gram and of the mass left to shorter grams by context."""
    total = np.bincount(context, count, 1 << BITS)
    kinds = np.bincount(context, minlength=1 << BITS)
    own = np.zeros(1 << BITS, np.float32)
    own[slot] = np.maximum(count - DISCOUNT, 0) / total[context]
    rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    return own, np.minimum(rest, 1.0).astype(np.float32)


class GramCounts:
    """Counts of rows of table slots, gathered piece by piece."""

    def __init__(self) -> None:
        self.kinds, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, *columns: np.ndarray) -> None:
        packed = columns[0].astype(np.int64)
        for c in columns[1:]:
            packed = (packed << BITS) | c
        kinds, count = np.unique(packed, return_counts=True)
        self.kinds, place = np.unique(np.concatenate([self.kinds, kinds]), return_inverse=True)
        self.count = np.bincount(place, np.concatenate([self.count, count])).astype(np.int64)

    def column(self, from_last: int) -> np.ndarray:
        return (self.kinds >> (BITS * from_last)) & ((1 << BITS) - 1)


class ToxicityModel:
    """Tables of both classes and of the shared shorter grams, and the logistic curve."""

    def __init__(self, texts: list[str], toxic: list[int], counts: dict[int, int]) -> None:
        truth, held = np.array(toxic), np.arange(len(texts)) % 4 == 0
        own, shared = (GramCounts(), GramCounts()), [GramCounts() for _ in range(ORDER - 1)]
        for label in (0, 1):
            chosen = [t for t, y in zip(np.array(texts, dtype=object)[~held], truth[~held]) if y == label]
            for at in range(0, len(chosen), PIECE):
                letters, _, _ = letter_bytes(pa.array(chosen[at : at + PIECE], pa.string()))
                slots = [np.zeros(len(letters), np.int32), *gram_slots(letters, ORDER, BITS)]
                own[label].add(slots[ORDER][1:], slots[ORDER - 1][:-1])
                for k, counts_of in enumerate(shared, 1):  # with the longer gram that ends in each
                    counts_of.add(slots[k + 1][1:], slots[k][1:], slots[k - 1][:-1])
        self.own = [discounted(c.column(1), c.column(0), c.count) for c in own]
        self.shared = []
        for longer in shared:  # a shorter gram counts once for each longer one that ends in it
            c = GramCounts()
            c.add(longer.column(1), longer.column(0))
            self.shared.append(discounted(c.column(1), c.column(0), c.count))
        self.curve = np.array([1.0, 0.0])
        tried, y = [t for t, h in zip(texts, held) if h], truth[held]
        x = np.concatenate([self.difference(*letter_bytes(pa.array(tried[at : at + PIECE], pa.string())))
                            for at in range(0, len(tried), PIECE)])
        weight = np.where(y == 1, counts.get(1, 0) / max(1, (y == 1).sum()), counts.get(0, 0) / max(1, (y == 0).sum()))
        self.curve = fit_curve(x, y, weight / weight.sum())

    def difference(self, letters: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Log-likelihood of each text per word on the toxic side, less that on the ordinary one."""
        slots = gram_slots(letters, ORDER, BITS)
        known = np.full(len(letters), 1 / 256, np.float32)
        context = np.zeros(len(letters), np.int32)
        for slot, (own, rest) in zip(slots, self.shared):
            known = own[slot] + rest[context] * known
            context[1:] = slot[:-1]
        ordinary, toxic = (own[slots[-1]] + rest[context] * known for own, rest in self.own)
        gap = letters == 32
        start, stop = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 2
        ratio = np.exp(np.clip(sums(np.log(toxic / ordinary), start, stop), -30, 30))
        words = np.searchsorted(start, first), np.searchsorted(start, last)
        return sums(np.log1p(TOXIC_SHARE * (ratio - 1)), *words) / np.maximum(words[1] - words[0], 1)


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Slope and offset of a weighted logistic regression on one number, by Newton steps with a little shrinkage."""
    scale = x.std() + 1e-9
    columns, curve = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ curve, -30, 30)))
        slope = columns.T @ (weight * (p - y)) + 1e-4 * curve
        curve -= np.linalg.solve((columns * (weight * p * (1 - p))[:, None]).T @ columns + 1e-4 * np.eye(2), slope)
    return curve / [scale, 1]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", per_class: int = 1500, carry: list[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, and ``predicted`` (1 from 0.5 on).

    The models learn from about ``per_class`` toxic and as many ordinary
    documents of ``labels`` (doc_id, label 0 or 1).  Null and empty texts get the
    score of a text that speaks for neither side.  If one class has no labelled
    document, every score is that class's share.
    Repeated rows get equal scores.  ``carry`` names the columns to
    return (all by default); namesakes of the new columns are replaced.
    """
    new = ["score", "predicted"]
    kept = [c for c in (carry or docs.columns) if c in other_columns(docs, new)]
    texts, toxic, counts = labelled_sample(docs.withColumnRenamed(text, "text"), labels, per_class)
    model = ToxicityModel(texts, toxic, counts) if len(set(toxic)) == 2 else float(bool(toxic) and toxic[0])
    shared = docs.sparkSession.sparkContext.broadcast(model if isinstance(model, float) else vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value if isinstance(shared.value, float) else restored(ToxicityModel, shared.value)
        for batch in slices(batches, text, 1 << 20):
            if isinstance(model, float):
                p = np.full(batch.num_rows, model)
            else:
                slope, offset = model.curve
                p = 1 / (1 + np.exp(-np.clip(model.difference(*letter_bytes(batch.column(text))) * slope + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(p), pa.array((p >= 0.5).astype(np.int32))], names=kept + new)

    fields = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "score double", "predicted int"])
    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(score, fields)

"""Letter runs of texts as hashed byte n-grams, and bounded samples of labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import LOWER, text_bytes

GAP = 4
LETTER = np.where(((LOWER >= 97) & (LOWER <= 122)) | (LOWER >= 128), LOWER, 32).astype(np.uint8)
"""ASCII letters in lower case and all bytes beyond ASCII stay, others count as a space."""


def remainder(key: Column | str, divisor: int) -> Column:
    """Remainder of the CRC-32 of a key's text, by which rows are held out; null counts as empty."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % divisor


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts, each text after ``GAP`` spaces and followed by one, and where the texts start and end."""
    data, offsets = text_bytes(texts)
    size, n = np.diff(offsets), len(texts)
    shift = (GAP + 1) * np.arange(n) + GAP
    out = np.full(len(data) + (GAP + 1) * n, 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(shift, size)] = LETTER[data]
    return out, offsets[:-1] + shift, offsets[1:] + shift + 1


def gram_slots(letters: np.ndarray, longest: int, bits: int) -> list[np.ndarray]:
    """For lengths 1 to ``longest``, the table slot of the gram that ends at each byte."""
    grams, out = np.zeros(len(letters), np.uint64), []
    for length in range(1, longest + 1):
        grams[1:] = grams[:-1] * np.uint64(257)
        grams = grams + letters + np.uint64(length)
        out.append(((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int32))
    return out


def restored(kind: type, state: dict) -> object:
    """An object with the given attributes.

    A broadcast object names its class, which executors without this package don't
    find.  So its attributes are sent, and the class comes with the task's function.
    """
    made = kind.__new__(kind)
    vars(made).update(state)
    return made


def sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sums of rows first to last - 1, each independent of its neighbours but for rounding."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[last] - total[first]


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[list, list, dict]:
    """Texts and labels of about ``per_label`` documents per label, and all labels' counts.

    ``labels`` has ``doc_id`` and ``label``.  Rows are chosen by a hash of their
    id, so the same tables give the same sample.
    """
    labels = labels.filter("doc_id is not null and label is not null")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return [], [], {}
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_label / n)]), F.col("label"))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000).select("doc_id", "label")
    # at most about per_label rows for each label, so every task can hold them
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen.distinct()), "doc_id")
    rows = sorted(tuple(r) for r in rows.select(F.xxhash64("doc_id", F.lit(9)), "text", "label").collect())
    return [r[1] for r in rows], [r[2] for r in rows], counts

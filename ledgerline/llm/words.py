"""Words, word hashes and word runs of Arrow text columns, computed with NumPy.

A batch is read as one array of UTF-8 bytes.  A table of 256 flags says which
bytes belong to words; A-Z count as a-z.  Each word gets a 64-bit hash that
depends on its bytes only, so equal words agree on every executor.  Texts are
cut into bounded pieces at word boundaries, which keeps the memory of a task
small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

U64 = np.uint64
PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_flags(pairs: Sequence[tuple[int, int]]) -> np.ndarray:
    """256 flags that are false for the given inclusive byte ranges."""
    flags = np.ones(256, dtype=bool)
    for first, last in pairs:
        flags[first : last + 1] = False
    return flags


SPACED = byte_flags([(0x20, 0x20), (0x09, 0x0D)])
"""Words are runs of anything but ASCII white space."""

ALPHANUMERIC = byte_flags([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
"""Words are runs of ASCII letters, digits and all characters beyond ASCII."""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=U64) * U64(BASE))[LOWER]


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWER = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    if len(POWER.get("up", ())) < n:
        POWER["up"], POWER["down"] = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)
    return POWER["up"], POWER["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets at which texts start and end; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if len(column) == 0 or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return raw, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or one row where a text is longer."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def find_words(
    data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte and 64-bit hash of every word, and the n + 1 offsets of each text's words."""
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        to = min(len(data), at + PIECE)
        if to < len(data) and word_byte[data[to]]:  # go on to the end of the word, or of its text
            text_end = int(offsets[np.searchsorted(offsets, to, "left")])
            step = to
            while step < text_end:
                gap = np.flatnonzero(~word_byte[data[step : min(step + PIECE, text_end)]])
                if len(gap):
                    step += int(gap[0])
                    break
                step = min(step + PIECE, text_end)
            to = step
        piece = data[at:to]
        inside = np.zeros(len(piece) + 2, dtype=bool)
        inside[1:-1] = word_byte[piece]
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = offsets[np.searchsorted(offsets, at, "left") : np.searchsorted(offsets, to, "left")] - at
        first[cuts] |= inside[1:-1][cuts]
        cuts = cuts[cuts > 0] - 1
        last[cuts] |= inside[1:-1][cuts]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = power_tables(max(PIECE, len(piece)))
        total = np.zeros(len(piece) + 1, dtype=U64)
        np.cumsum(BYTE_CODE[piece] * up[: len(piece)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = to
    def join(parts: list, kind: type) -> np.ndarray:
        return np.concatenate(parts) if parts else np.zeros(0, kind)

    starts = join(starts, np.int64)
    return starts, join(ends, np.int64), join(hashes, U64), np.searchsorted(starts, offsets)


def run_hashes(hashes: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the ``length`` words from each position, or only from the positions ``at``."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n if at is None else len(at), length, dtype=U64)
    for k in range(length):
        total = total * U64(0xD6E8FEB86659FD93) + (hashes[k : k + n] if at is None else hashes[at + k])
    return mix(total)


def other_columns(df: DataFrame, taken: Sequence[str]) -> list[str]:
    """Columns of ``df`` that an operator can return beside its own ``taken`` ones, which replace namesakes."""
    names = {x.lower() for x in taken}
    return [c for c in df.columns if c.lower() not in names]

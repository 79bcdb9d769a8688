"""Benchmark passages inside training documents, found by winnowing.

Both sides are cut into runs of ``gram`` words.  Of every ``words - gram + 1``
consecutive runs the one with the smallest hash is kept as a fingerprint, so
two texts that share ``words`` consecutive words always share a fingerprint at
the same place.  Where a document's fingerprint joins one of the benchmark, the
match is extended to all whole windows around it.

The benchmark is dealt out to the tasks in blocks of at most ``block_windows``
windows (16 bytes each), and every document meets every block: documents are
never shuffled, and a passage that a third of them share costs no more than
another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ledgerline.llm.words import ALPHANUMERIC, find_words, other_columns, run_hashes, slices, text_bytes
from ledgerline.sources.writers import write_and_reload

SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())]))
FOUND = [StructField("n_words", LongType()), StructField("hit_spans", SPANS), StructField("item_ids", ArrayType(StringType()))]


def fingerprints(hashes: np.ndarray, gram: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that are smallest in some window of ``words`` words."""
    runs, wide = run_hashes(hashes, gram), words - gram + 1
    if len(runs) < wide:
        return np.zeros(0, np.int64), runs[:0]
    least = np.lib.stride_tricks.sliding_window_view(runs, wide).min(axis=1)
    keep = np.zeros(len(runs), dtype=bool)
    for k in range(wide):
        keep[k : k + len(least)] |= runs[k : k + len(least)] == least
    at = np.flatnonzero(keep)
    return at, runs[at]


def item_blocks(items: DataFrame, item_id: str, text: str, gram: int, words: int, block_windows: int) -> Iterator[dict]:
    """The benchmark's windows by length, each with its items, and its fingerprints."""
    def packed(ids: list, windows: dict, prints: list) -> dict:
        out = {"ids": np.array(ids, dtype=object), "prints": np.unique(np.concatenate(prints or [np.zeros(0, np.uint64)]))}
        out["windows"] = {}
        for length, parts in windows.items():
            hashes, owner = np.concatenate([h for h, _ in parts]), np.concatenate([np.full(len(h), i) for h, i in parts])
            order = np.argsort(hashes, kind="stable")
            out["windows"][length] = hashes[order], owner[order]
        return out

    ids, windows, prints, held = [], {}, [], 0
    for name, body in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        data, offsets = text_bytes(pa.array([body], pa.string()))
        hashes = find_words(data, offsets, ALPHANUMERIC)[2]
        if not len(hashes):
            continue
        length = min(words, len(hashes))
        own = np.unique(run_hashes(hashes, length))
        windows.setdefault(length, []).append((own, len(ids)))
        ids.append(name or "")
        held += len(own)
        if length == words:
            prints.append(fingerprints(hashes, gram, words)[1])
        if held >= block_windows:
            yield packed(ids, windows, prints)
            ids, windows, prints, held = [], {}, [], 0
    if ids:
        yield packed(ids, windows, prints)


def found_in(hashes: np.ndarray, offsets: np.ndarray, block: dict, gram: int, words: int) -> Iterator[tuple]:
    """(first word, length, text, first and last place among the block's windows) of all windows that occur."""
    for length, (known, _) in block["windows"].items():
        if length == words:
            at, runs = fingerprints(hashes, gram, words)
            near = np.minimum(np.searchsorted(block["prints"], runs), len(block["prints"]) - 1)
            at = at[block["prints"][near] == runs]
            at = np.unique((at[:, None] - np.arange(words - gram + 1)).ravel())
            at = at[(at >= 0) & (at + length <= len(hashes))]
        else:
            at = np.arange(max(0, len(hashes) - length + 1))
        doc = np.searchsorted(offsets, at, "right") - 1
        whole = at + length <= offsets[doc + 1] if len(at) else np.zeros(0, bool)
        at, doc = at[whole], doc[whole]
        own = run_hashes(hashes, length, at)
        low, high = np.searchsorted(known, own, "left"), np.searchsorted(known, own, "right")
        hit = high > low
        yield length, at[hit], doc[hit], low[hit], high[hit]


def mark_overlaps(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    carry: list[str] | None = None,
    words: int = 10,
    gram: int = 5,
    block_windows: int = 2_000_000,
) -> DataFrame:
    """Add to each document what it shares with the benchmark ``items``.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A window is ``words`` consecutive words of an item, or all words of an item
    that has fewer.  ``n_words`` counts the document's words, ``hit_spans`` are
    the maximal runs (start, stop) of words that lie inside any occurring
    window, ``item_ids`` the items (as strings) that have one.

    Null and empty texts have no words and no hits, items without words match
    nothing, and a null item id reads as ''.  Repeated rows are judged one by
    one.  ``carry`` names the columns to return (all by default); input columns
    named like the new ones are replaced.
    """
    new = [f.name for f in FOUND]
    kept = [c for c in (carry or docs.columns) if c in other_columns(docs, new)]
    schema = StructType([docs.schema[c] for c in kept] + FOUND)
    sc = docs.sparkSession.sparkContext
    run_kind, ids_kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])), pa.list_(pa.string())

    def job(block: dict | None, before: bool, kept: list[str]):
        shared = sc.broadcast(block)

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in slices(batches, text):
                _, _, hashes, offsets = find_words(*text_bytes(batch.column(text)), ALPHANUMERIC)
                n = batch.num_rows
                edge, owners = np.zeros(len(hashes) + 1, np.int64), [set() for _ in range(n)] if before else {}
                if before:  # what earlier blocks have found
                    for i, (runs, ids) in enumerate(zip(batch.column("hit_spans").to_pylist(), batch.column("item_ids").to_pylist())):
                        owners[i].update(ids)
                        for run in runs:
                            edge[offsets[i] + run["start"]] += 1
                            edge[offsets[i] + run["stop"]] -= 1
                for length, at, doc, low, high in found_in(hashes, offsets, block, gram, words) if block else ():
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + length, -1)
                    count = high - low
                    place = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                    pairs = np.unique(np.repeat(doc, count) * len(block["ids"]) + block["windows"][length][1][place])
                    for i, own in zip(pairs // len(block["ids"]), block["ids"][pairs % len(block["ids"])]):
                        (owners[i] if before else owners.setdefault(int(i), set())).add(own)
                inside = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
                first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
                cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(hashes))]
                both = cut[inside[1:-1][cut] & inside[1:-1][cut - 1]]
                first[both], last[both - 1] = True, True
                start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
                doc = np.searchsorted(offsets, start, "right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array((x - offsets[doc]).astype(np.int32)) for x in (start, stop)], ["start", "stop"])
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, offsets).astype(np.int32)), runs)
                ids = [sorted(owners[i]) if before or i in owners else [] for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in kept] + [pa.array(np.diff(offsets)), spans.cast(run_kind), pa.array(ids, ids_kind)],
                    names=kept + new)
        return mark

    blocks = item_blocks(items, item_id, item_text, gram, words, block_windows)
    held, follow = next(blocks, None), next(blocks, None)
    if follow is None:
        return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(job(held, False, kept), schema)
    # several blocks: the text travels on, and each pass is stored so that a task holds one block at a time
    through = list(dict.fromkeys([*kept, text]))
    out, before = docs.select(*through), False
    wide = StructType([docs.schema[c] for c in through] + FOUND)
    while held is not None:
        out = write_and_reload(out.mapInArrow(job(held, before, through), wide), "overlaps")
        held, follow, before = follow, next(blocks, None), True
    return out.select(*kept, *new)


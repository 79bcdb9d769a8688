"""Removal of passages that stand earlier in the corpus, byte by byte.

A window is ``LENGTH`` bytes.  Of the runs of ``GRAM`` bytes in a window, the one
with the smallest hash is its anchor; equal windows have equal anchors at the
same place.  Windows can therefore only repeat where anchors do, which leaves out
nearly all of the text.  For each repeated anchor the bytes around it are sent to
one place, where the windows over them are compared, and the first occurrence of
each window in the order of documents and positions is told from later ones.

Later copies of a whole text are set aside first.  Before anything is sent, each
piece of a task drops what it has seen in an earlier document with the same
surroundings, so a passage that many documents share is sent a few times only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import BASE, PIECE, U64, mix, power_tables, slices, text_bytes
from ledgerline.sources.writers import write_and_reload

LENGTH, GRAM = 100, 32
REACH = LENGTH - GRAM
"""A window starts at most so many bytes before its anchor."""

SEGMENT = 1 << 22
MAX_SHARED_ROWS = 5_000_000
"""A list of row numbers up to this length is sent to all tasks; longer ones are joined."""

CROWD = 20_000
"""The surroundings of an anchor go to one task up to this number; beyond it, their windows are dealt out to all tasks."""

PARTS = 1024
"""A window that many rows share is looked for in so many parts of them at a time."""

CODE = mix(np.arange(1, 257, dtype=U64) * U64(BASE))


def run_codes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each position on."""
    if len(data) < length:
        return np.zeros(0, U64)
    up, down = power_tables(max(PIECE, len(data) + 1))
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(CODE[data] * up[: len(data)], out=total[1:])
    return mix((total[length:] - total[:-length]) * down[: len(data) - length + 1])


def find_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's anchors, and the first and last window that each is the anchor of."""
    hashes, firsts, lasts = [], [], []
    for start in range(0, max(0, len(data) - LENGTH + 1), SEGMENT):
        runs = run_codes(data[start : start + SEGMENT + LENGTH - 1], GRAM)
        # the upper hash bits lead, the place decides ties: the least value of a window tells its anchor
        least = (runs & ~U64(2 * SEGMENT - 1)) | np.arange(len(runs), dtype=U64)
        width = 1
        while width <= REACH:
            step = min(width, REACH + 1 - width)
            least = np.minimum(least[: len(least) - step], least[step:])
            width += step
        chosen = (least & U64(2 * SEGMENT - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        hashes.append(runs[chosen[first]])
        firsts.append(first + start)
        lasts.append(np.append(first[1:], len(chosen)) - 1 + start)
    if not hashes:
        return np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(lasts)


def ranges(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(places) != 1)
    return places[np.append(0, cut + 1)], places[np.append(cut, len(places) - 1)]


def list_anchors(rows: DataFrame) -> DataFrame:
    """Each text's distinct anchors and how often they occur in it."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            found = [np.unique(find_anchors(data[a:b])[0], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
            row = batch.column("row").take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f, _ in found])))
            anchor, times = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(anchor.view(np.int64)), pa.array(times.astype(np.int32))], names=["row", "anchor", "times"])

    return rows.select("row", "text").mapInArrow(anchors, "row long, anchor long, times int")


SURROUNDINGS = "anchor long, doc_id long, row long, first long, seen boolean, around binary"


def list_surroundings(rows: DataFrame) -> DataFrame:
    """The bytes of all windows over each anchor in ``anchors``; ``seen`` and no bytes if an earlier row of the piece has them."""
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            out = []
            for i, (doc, row) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist())):
                text = data[offsets[i] : offsets[i + 1]]
                hashes, first, last = find_anchors(text)
                wanted = np.isin(hashes, batch.column("anchors")[i].values.to_numpy().view(U64))
                out += [(h, doc, row, f, text[f : t + LENGTH].tobytes()) for h, f, t in
                        zip(hashes[wanted].view(np.int64).tolist(), first[wanted].tolist(), last[wanted].tolist())]
            out.sort(key=lambda r: (NONE if r[1] is None else r[1], r[2], r[3]))
            met, told = set(), []
            for h, doc, row, first, around in out:
                known = (h, around) in met
                met.add((h, around))
                told.append((h, doc, row, first, known, len(around).to_bytes(4, "little") if known else around))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*told) if told else [()] * 6, kinds)],
                names=["anchor", "doc_id", "row", "first", "seen", "around"])

    return rows.mapInArrow(surroundings, SURROUNDINGS)


NONE = -(1 << 63)


def repeated_windows(members: DataFrame) -> DataFrame:
    """Byte ranges (start, stop) of rows whose windows stand earlier, from surroundings in order within each anchor."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, met = None, set()
        for batch in batches:
            key, rows, first = (batch.column(c).to_numpy() for c in ("anchor", "row", "first"))
            data, offsets = text_bytes(batch.column("around"))
            windows = run_codes(data, LENGTH).tolist()
            out = []
            for i, (k, row, at) in enumerate(zip(key.tolist(), rows.tolist(), first.tolist())):
                if k != anchor:
                    anchor, met = k, set()
                own = windows[offsets[i] : offsets[i + 1] - LENGTH + 1]
                again = np.fromiter((w in met for w in own), bool, len(own))
                met.update(own)
                if again.any():
                    out += [(row, at + a, at + b + LENGTH) for a, b in zip(*ranges(np.flatnonzero(again)))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["row", "start", "stop"])

    by = ["anchor", F.col("doc_id").asc_nulls_first(), "row", "first"]
    return members.repartition("anchor").sortWithinPartitions(*by).select("anchor", "row", "first", "around").mapInArrow(
        compare, "row long, start long, stop long")


def repeated_windows_of_crowds(members: DataFrame) -> DataFrame:
    """The same byte ranges where anchors have too many surroundings for one task.

    Every window becomes a row.  Its first occurrence is the least of those in
    each part of the rows; all others stand later.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("around"))
            n = np.diff(offsets) - LENGTH + 1
            owner = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            code = run_codes(data, LENGTH)[offsets[owner] + place].view(np.int64)
            anchor, doc, row = (batch.column(c).take(pa.array(owner)) for c in ("anchor", "doc_id", "row"))
            start = batch.column("first").to_numpy()[owner] + place
            yield pa.RecordBatch.from_arrays(
                [anchor, doc, row, pa.array(start), pa.array(code)], names=["anchor", "doc_id", "row", "start", "code"])

    found = members.select("anchor", "doc_id", "row", "first", "around").mapInArrow(
        windows, "anchor long, doc_id long, row long, start long, code long")
    found = write_and_reload(found.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS))), "crowded_windows")
    window = ["anchor", "code"]
    parts = found.groupBy(*window, "part").agg(F.min(F.struct("doc_id", "row", "start")).alias("least"), F.count("*").alias("n"))
    least = parts.groupBy(*window).agg(F.min("least").alias("least"), F.sum("n").alias("n")).filter("n > 1")
    least = parts.select(*window, "part").join(least.drop("n"), window)
    later = found.join(least, [*window, "part"]).filter("row <> least.row or start <> least.start")
    return later.select("row", "start", (F.col("start") + LENGTH).alias("stop"))


def remove_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``n_bytes``, ``removed`` (byte ranges) and ``kept_text`` (the remaining bytes).

    A byte goes if it lies in any ``LENGTH`` bytes that also start earlier: in a
    document with a smaller id (null first, then in the order of rows), or before
    in the same one.  All is judged on the texts as given.  Null and short texts
    lose nothing.  Since cuts can fall inside a character, ``kept_text`` is
    binary.  Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    told = write_and_reload(rows.select("row", "doc_id", F.octet_length("text").alias("size"), F.sha2("text", 256).alias("digest"))
                            .filter(F.col("size") >= LENGTH), "text_digests")
    first = told.groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = told.join(first, "digest").filter("row <> first.row").select("row", F.col("size").cast("long").alias("size"))
    copies = write_and_reload(copies, "later_copies")
    few = copies.count() <= MAX_SHARED_ROWS
    anchors = list_anchors(rows).join(F.broadcast(copies) if few else copies, "row", "left_anti")
    anchors = write_and_reload(anchors, "anchors")
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("n")).filter("n > 1").select("anchor")
    wanted = anchors.join(repeated, "anchor", "left_semi").groupBy("row").agg(F.collect_list("anchor").alias("anchors"))
    members = list_surroundings(rows.join(wanted, "row").select("row", "doc_id", "text", "anchors"))
    members = write_and_reload(members, "surroundings")
    inside = members.filter("seen").select(
        "row", F.col("first").alias("start"), (F.col("first") + F.conv(F.hex(F.reverse("around")), 16, 10).cast("long")).alias("stop"))
    members = members.filter("not seen")
    crowds = write_and_reload(members.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor"), "crowded_anchors")
    n_crowds = crowds.count()
    if n_crowds:
        crowds = F.broadcast(crowds) if n_crowds <= MAX_SHARED_ROWS else crowds
        inside = inside.union(repeated_windows_of_crowds(members.join(crowds, "anchor", "left_semi")))
        members = members.join(crowds, "anchor", "left_anti")
    found = repeated_windows(members).union(inside)
    found = found.union(copies.select("row", F.lit(0).cast("long"), "size")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("found"))
    return cut_ranges(rows.join(found, "row", "left"))


def cut_ranges(rows: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            removed, kept = [], []
            for a, b, found in zip(offsets[:-1], offsets[1:], batch.column("found")):
                runs: list[dict] = []
                for r in found.as_py() or ():
                    if runs and r["start"] <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(runs[-1]["stop"], r["stop"])
                    else:
                        runs.append(dict(r))
                edges = [0, *(x for r in runs for x in (r["start"], r["stop"])), b - a]
                kept.append(b"".join(data[a + s : a + t].tobytes() for s, t in zip(edges[::2], edges[1::2])))
                removed.append(runs)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, kind), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept_text"])

    return rows.select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept_text binary")

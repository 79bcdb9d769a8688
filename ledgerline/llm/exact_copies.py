"""Exact copies found by naming blocks of text.

Every text is cut into blocks of fixed size.  Sorting all blocks gives equal
blocks the same integer name and different blocks different ones.  Neighbouring
names of a text are then paired and the pairs sorted and named in the same way,
until one name is left for each text.  Names are equal exactly if texts are:
nothing depends on a hash being free of collisions.

A sort deals rows by a hash of the value, the value and the row number, so a block that a third of all
rows contain is spread over many tasks.  Where a value goes on in the next task,
the list of the tasks' first and last values gives it the same name there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerline.llm.words import LOWER, text_bytes, slices
from ledgerline.sources.writers import write_and_reload

BLOCK = 4096


def cut_blocks(docs: DataFrame, text: str) -> DataFrame:
    """Row number, block number, number of blocks, block and, with the first block, the digest of the lower-cased text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            data = LOWER[data]
            size = np.diff(offsets)
            count = np.maximum(-(-size // BLOCK), 1)
            row = np.repeat(np.arange(len(size)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = offsets[row] + place * BLOCK
            ends = np.append(start, offsets[-1]).astype(np.int32)
            blocks = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            digests = np.array([hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])], dtype=object)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(take), batch.column("doc_id").take(take), pa.array(place), pa.array(count[row]),
                 blocks, pa.array(np.where(place == 0, digests[row], None), pa.binary())],
                names=["row", "doc_id", "place", "blocks", "value", "digest"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"row long, doc_id {kind}, place long, blocks long, value binary, digest binary")


def name_values(rows: DataFrame) -> DataFrame:
    """Replace the binary column ``value`` by ``name``, an integer that is equal exactly for equal values."""
    kept = [c for c in rows.columns if c != "value"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, at = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            value = batch.column("value")
            new = np.ones(len(value), dtype=bool)
            new[1:] = pc.not_equal(value.slice(1), value.slice(0, len(value) - 1)).to_numpy(zero_copy_only=False)
            first = value[0].as_py()
            new[0] = last is not None and first != last
            name = at + np.cumsum(new)
            # the task's first value travels with its first row, its last one with an extra row at the end
            edge = pa.array([first if last is None else None] + [None] * (len(value) - 1), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(np.full(len(value), part)), pa.array(name), edge],
                names=[*kept, "part", "local", "edge"])
            last, at = value[len(value) - 1].as_py(), int(name[-1])
        if last is not None:
            ends = {"part": pa.array([part]), "local": pa.array([at]), "edge": pa.array([last], pa.binary())}
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, batch.schema.field(c).type) for c in kept] + list(ends.values()), names=[*kept, *ends])

    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema if f.name != "value"]
                        + [StructField("part", LongType()), StructField("local", LongType()), StructField("edge", BinaryType())])
    # 96 bits of hash lead the order, so that the sampled limits between tasks are short whatever the blocks are
    by = [F.xxhash64("value"), F.hash("value")]
    ordered = rows.repartitionByRange(*by, "row", "place").sortWithinPartitions(*by, "value", "row", "place")
    numbered = write_and_reload(ordered.mapInArrow(number, schema), "named_blocks")
    base, at, end = [], 0, None
    # two rows for each task: its first and last value
    edges = numbered.filter("edge is not null").select("part", "local", "edge", F.col("row").isNull().alias("last"))
    for part, local, edge, last in sorted(edges.collect(), key=lambda r: (r["part"], r["last"])):
        if last:
            at, end = at + local, edge
        else:
            at += end is not None and edge != end
            base.append((part, at))
    bases = F.broadcast(numbered.sparkSession.createDataFrame(base, "part long, base long"))
    return numbered.filter("row is not null").join(bases, "part").select(*kept, (F.col("base") + F.col("local")).alias("name"))


def group_exact_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row's ``doc_id`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical after lower-casing A-Z; null counts as
    empty.  ``keep_id`` is the largest document id of a group and ``kept`` marks
    it; a group without any id is kept as a whole.  Repeated rows count as copies,
    and all rows with the kept id are marked.  Other columns are ignored.
    """
    named = write_and_reload(name_values(cut_blocks(docs, text)), "block_names")
    whole = named.filter("blocks = 1").select("row", "doc_id", "digest", F.lit(0).alias("level"), "name")
    rest, level = named.filter("blocks > 1"), 0
    while not rest.isEmpty():
        level += 1
        # the names of a pair, in two halves of 16 bytes; an odd last block is paired with none
        half = F.lpad(F.hex("name"), 16, "0")
        pairs = rest.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max("doc_id").alias("doc_id"), F.ceil(F.first("blocks") / 2).alias("blocks"), F.max("digest").alias("digest"),
            F.unhex(F.concat(F.max(F.when(F.col("place") % 2 == 0, half)),
                             F.coalesce(F.max(F.when(F.col("place") % 2 == 1, half)), F.lit("")))).alias("value"))
        named = write_and_reload(name_values(pairs), "block_names")
        whole = whole.union(named.filter("blocks = 1").select("row", "doc_id", "digest", F.lit(level), "name"))
        rest = named.filter("blocks > 1")
    groups = whole.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return whole.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))

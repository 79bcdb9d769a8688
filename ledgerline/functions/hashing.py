"""Reproducible randomness and global ranking.

``rand(seed)`` depends on how rows are partitioned, so shuffles and samples
here are driven by a seeded hash of each row's keys instead: the first 15 hex
digits of the md5 of the keys joined by ':', read as a non-negative 60-bit
long.  The same rows and seed give the same order on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(*keys: Column | str) -> Column:
    """60-bit hash of the ':'-joined string forms of ``keys``."""
    parts = [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15), 16, 10).cast("long")


def unit_hash(*keys: Column | str) -> Column:
    """A value in [0, 1) derived from ``seeded_hash``."""
    return seeded_hash(*keys).cast("double") / F.lit(float(1 << HASH_BITS))


def global_position(
    df: DataFrame,
    order_hash: Column,
    tie: str,
    by: Sequence[str] = (),
    bucket_bits: int = 10,
    out: str = "pos",
    count_col: str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the order (hash, tie) within ``by``.

    A plain ``row_number`` over the whole table runs in one task.  Instead the
    hash range is cut into ``2**bucket_bits`` buckets; each bucket is ranked in
    its own window partition and shifted by the row count of all lower buckets.
    The per-bucket count table has at most (groups x buckets) rows, so joining
    it back is cheap, and hash buckets are even, so no task gets a hot key.
    Optionally ``count_col`` receives the group's total row count.  A caller
    ordering by a plain column instead of a hash passes ``bucket``, any
    value that grows with that order (for example the column divided by a
    fixed width), so each bucket is still ranked in its own task.
    """
    by = list(by)
    shift = HASH_BITS - bucket_bits
    keyed = df.withColumn("_h", order_hash).withColumn(
        "_b", F.shiftright(F.col("_h"), shift) if bucket is None else bucket.cast("long")
    )
    counts = keyed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wb = Window.partitionBy(*by).orderBy("_b")
    counts = counts.withColumn(
        "_off", F.coalesce(F.sum("_bn").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if count_col:
        counts = counts.withColumn(count_col, F.sum("_bn").over(Window.partitionBy(*by)))
    counts = counts.drop("_bn")
    w = Window.partitionBy(*by, "_b").orderBy("_h", tie)
    ranked = keyed.withColumn("_r", F.row_number().over(w))
    return (
        ranked.join(counts, on=[*by, "_b"], how="inner")
        .withColumn(out, (F.col("_off") + F.col("_r") - 1).cast("long"))
        .drop("_h", "_b", "_r", "_off")
    )

"""Span reading, number masking, subword alignment and detokenisation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import code_point_pieces
from ledgerline.sources.writers import in_small_tasks


def test_code_point_pieces(spark):
    df = spark.createDataFrame([("déjà-vu",), ("",), ("ab",)], "t string")
    got = [r[0] for r in df.select(code_point_pieces(F.col("t"))).collect()]
    assert got[0] == ["déj", "##à-v", "##u"]
    assert got[1] == [] and got[2] == ["ab"]


def test_wide_rows_are_written_by_tasks_of_bounded_size(spark):
    rows = spark.range(5000, numPartitions=1).withColumnRenamed("id", "sent_id")
    sizes = [r["n"] for r in in_small_tasks(rows, "sent_id", most=100).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200

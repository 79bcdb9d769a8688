"""Cases that the test tables don't hold."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.functions.numbers import number_or_percent
from ledgerline.operators.vocabulary import simple_words
from ledgerline.streaming.jobs import read_stream


def test_words_keep_apostrophes(spark):
    assert spark.sql("select \"Don't, stop\" s").select(simple_words(F.col("s"))).first()[0] == ["don't", "stop"]


def test_percent_after_a_space(spark):
    assert spark.sql("select '12.5 %' s").select(number_or_percent(F.col("s"))).first()[0] == 0.125


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    replies = spark.read.parquet(os.path.join(small_dir, "labeller_replies.parquet"))
    replies.repartition(3).write.parquet(str(tmp_path / "labeller_replies.parquet"))
    stream = read_stream(spark, str(tmp_path), "labeller_replies").writeStream.format("memory").queryName("folder_replies")
    stream.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    assert spark.table("folder_replies").count() == replies.count()

"""Vocabulary jobs for the recurrent stance baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import vocabulary as V
from ledgerline.sources.tables import load

MAX_ID = 1999


def training_sentences(spark: SparkSession, tables_dir: str, cutoff: int = 2020, dataset: str | None = None) -> DataFrame:
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull() & (F.col("year") < cutoff))
    if dataset:
        rows = rows.filter(F.col("dataset") == dataset)
    return rows


def fit_vocabulary(spark: SparkSession, tables_dir: str, dataset: str | None = None, max_id: int = MAX_ID) -> DataFrame:
    """Frequency-ranked vocabulary of the stance training side; ids 2..max_id."""
    return V.fit_vocabulary(training_sentences(spark, tables_dir, dataset=dataset), "sent_id", "sentence", max_id)


def encode_tokens(spark: SparkSession, tables_dir: str, dataset: str | None = None, max_id: int = MAX_ID) -> DataFrame:
    """Every stance sentence as word ids of the fitted vocabulary (1 for unknown words)."""
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull())
    rows = rows.select("sent_id", V.simple_words(F.col("sentence")).alias("words"))
    ids = V.encode_words(rows, "sent_id", "words", fit_vocabulary(spark, tables_dir, dataset, max_id))
    return ids.select("sent_id", "ids", F.size("ids").cast("int").alias("length"))

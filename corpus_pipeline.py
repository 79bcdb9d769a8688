"""From raw documents to token files for training.

Each stage takes the documents that the one before kept and is stored before the
next one reads it.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.languages import identify_languages
from ledgerline.llm.mixing import mix_sources, training_order
from ledgerline.llm.near_copies import MAX_SHARED_IDS, group_near_copies
from ledgerline.llm.overlaps import mark_overlaps
from ledgerline.llm.queries import store_tokens
from ledgerline.sources.tables import load
from ledgerline.sources.writers import write_and_reload


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters or in no language that the documents' own ``lang`` values teach; fills in missing ones."""
    found = identify_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    kept = found.filter(~F.col("rejected")).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return kept.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; rows without an id stay."""
    dropped = group_near_copies(docs, similarity=0.8).filter(~F.col("kept")).select("doc_id").distinct()
    dropped = write_and_reload(dropped, "dropped_copies")
    few = dropped.count() <= MAX_SHARED_IDS
    return docs.join(F.broadcast(dropped) if few else dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten consecutive words with a benchmark item, or all words of a shorter one."""
    marked = mark_overlaps(docs, load(spark, sf_dir, "benchmark"))
    return marked.filter(F.size("hit_spans") == 0).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their weights, and stores them in the order of training."""
    return training_order(mix_sources(docs)).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the order in which the documents are stored, or by id if they aren't read from files."""
    order = ["_file", "_place"]
    try:
        stored = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        stored, order = docs, ["doc_id"]
    return store_tokens(stored, order)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_by_weight),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns where each document stands in the token files."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), "pipeline")
    return docs

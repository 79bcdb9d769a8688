"""Streaming jobs over the raw tables, each run to the end of the available input.

The table file (or a folder receiving new files) is the stream source; the
checkpoint and the versioned result table live under the shared checkpoint
folder unless the caller names them, so a rerun with the same folders
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.streaming import jobs as S


def labeller_reply_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Running per-dataset, per-seed reply counts and accuracy."""
    return S.reply_counts_stream(spark, tables_dir, root, checkpoint)


def run_results_stream_upsert(spark: SparkSession, tables_dir: str, root: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """The results table kept current from streamed result rows."""
    t = S.results_upsert_stream(spark, tables_dir, root, checkpoint)
    return t.select("dataset", "model", "seed", "learning_rate", "batch_size", "val_f1", "test_f1", "written_at")


def run_history_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Per-run progress of streamed training logs."""
    return S.history_stream(spark, tables_dir, root, checkpoint)


def evidence_score_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Current top five candidates per report from streamed retriever scores."""
    return S.top_evidence_stream(spark, tables_dir, 5, root, checkpoint)


def corpus_ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Document table built from streamed corpus files."""
    return S.document_ingest_stream(spark, tables_dir, root, checkpoint).select(
        "file_id", "group_name", "file_path", "text", F.col("n_tokens").cast("long")
    )

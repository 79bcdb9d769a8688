"""Structured Streaming jobs with restartable checkpoints.

Each job reads its table (a file or a folder that keeps receiving files) as
a stream, keeps its running state in Spark's checkpointed state store, and
stores through ``foreachBatch`` what a batch changed: batch ``b`` writes table
version ``v=b`` with overwrite.  A batch replayed after a failure rewrites
its own version, so a restart neither loses nor double-applies rows.  What a
batch writes grows with its own rows, not with the table; readers take each
key's newest row.

Late rows are accepted: no job sets a watermark that would drop them, and
every merge rule (first score, latest snapshot, distinct ids) is
order-independent, so arrival order never changes the final table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.functions.text import ws_token_count
from ledgerline.operators import runs as R
from ledgerline.operators.retrieval import rank_scores
from ledgerline.operators.stance import NEUTRAL, decode_reply
from ledgerline.session import work_dir
from ledgerline.sources.tables import SCHEMAS
from ledgerline.sources.writers import complete_versions

WHOLE_EVERY = 50
"""One in so many stored versions holds the whole table."""


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` from folder ``source``.

    ``source`` is either a folder that receives the table's files, or a folder
    of tables.  In the latter '<table>.parquet' is picked up, which may be one
    file or itself a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    own = hadoop.Path(f"{source.rstrip('/')}/{table}.parquet")
    files = own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(own):
        if files.getFileStatus(own).isDirectory():
            source = own.toString()
        else:
            reader = reader.option("pathGlobFilter", own.getName())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_batches(stream: DataFrame, checkpoint: str, output_mode: str, write_batch: Callable[[DataFrame, int], None]) -> None:
    """Run ``stream`` to the end of the available input."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its highest version ``v``."""
    values = [c for c in rows.columns if c not in (*keys, "v")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "v").alias("newest"))
    return newest.select(*keys, "newest.*")


def run_keyed(stream: DataFrame, keys: Sequence[str], root: str, checkpoint: str) -> DataFrame:
    """Run an aggregate over ``keys`` to the end of the available input and return its current rows.

    A batch stores only the keys whose rows it changed.  Every ``WHOLE_EVERY``th
    version holds the whole table instead, so readers merge a bounded number of
    versions however long the stream has been running.
    """
    schema = StructType([*stream.schema.fields, StructField("v", LongType())])

    def stored(spark: SparkSession, before: int | None = None) -> DataFrame:
        versions = [v for v in complete_versions(spark, root) if before is None or v < before]
        whole = max((v for v in versions if (v + 1) % WHOLE_EVERY == 0), default=0)
        paths = [f"{root}/v={v}" for v in versions if v >= whole]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", root).parquet(*paths)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % WHOLE_EVERY == 0:
            changed = batch.withColumn("v", F.lit(batch_id).cast("long"))
            batch = newest_rows(stored(batch.sparkSession, batch_id).unionByName(changed), keys)
        batch.write.mode("overwrite").parquet(f"{root}/v={batch_id}")

    run_batches(stream, checkpoint, "update", write_batch)
    return newest_rows(stored(stream.sparkSession), keys)


def _folders(spark: SparkSession, name: str, root: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = work_dir(spark, name)
    return root or f"{base}/table", checkpoint or f"{base}/checkpoint"


# --------------------------------------------------------------------------- jobs


def reply_counts_stream(spark: SparkSession, source: str, root: str | None = None, checkpoint: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Running correct / total / undecided reply counts per dataset and seed."""
    root, checkpoint = _folders(spark, "reply_counts", root, checkpoint)
    replies = read_stream(spark, source, "labeller_replies", files_per_batch)
    decoded = replies.select("reply_id", "dataset", "seed", "true_label",
                             decode_reply(F.col("text_output")).alias("pred")).dropDuplicates(["reply_id"])
    counts = decoded.groupBy("dataset", "seed").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count(F.when(F.col("pred") == F.col("true_label"), 1)).alias("n_correct"),
        F.count(F.when((F.col("pred") == NEUTRAL) & (F.col("true_label") != NEUTRAL), 1)).alias("n_undecided"),
    )
    current = run_keyed(counts, ["dataset", "seed"], root, checkpoint)
    return current.withColumn("accuracy", F.col("n_correct") / F.col("n_replies"))


def results_upsert_stream(spark: SparkSession, source: str, root: str | None = None, checkpoint: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """The results table kept current by merging each batch with the snapshot rule."""
    root, checkpoint = _folders(spark, "results_stream", root, checkpoint)
    rows = read_stream(spark, source, "run_results", files_per_batch)
    order = F.struct(
        F.col("written_at").alias("written_at"), F.col("val_f1").alias("_v"), F.col("test_f1").alias("_t"),
        *[F.col(m).alias(m) for m in R.RESULT_METRICS],
    )
    merged = rows.groupBy(*R.RESULT_KEY).agg(F.max(order).alias("_w"))
    current = run_keyed(merged, R.RESULT_KEY, root, checkpoint)
    return current.select(*R.RESULT_KEY, *[F.col(f"_w.{m}").alias(m) for m in R.RESULT_METRICS],
                          F.col("_w.written_at").alias("written_at"))


def history_stream(spark: SparkSession, source: str, root: str | None = None, checkpoint: str | None = None,
                   monitor: str = "val_macro_f1", files_per_batch: int | None = None) -> DataFrame:
    """Per run: epochs seen, last epoch, best epoch and value so far, last log time."""
    root, checkpoint = _folders(spark, "history_stream", root, checkpoint)
    rows = read_stream(spark, source, "run_history", files_per_batch)
    order = F.struct(
        F.col("logged_at").alias("logged_at"), (-F.col("loss")).alias("_neg_loss"),
        *[F.col(c).alias(c) for c in ["loss", "val_loss", "val_micro_f1", "val_macro_f1", "lr"]],
    )
    per_epoch = rows.groupBy("run_id", "epoch").agg(F.max(order).alias("_w"), F.max("logged_at").alias("_last"))
    current = run_keyed(per_epoch, ["run_id", "epoch"], root, checkpoint)
    epochs = current.select("run_id", "epoch", *[F.col(f"_w.{c}").alias(c) for c in
                                                 ["loss", "val_loss", "val_micro_f1", "val_macro_f1", "lr"]], "_last")
    report = R.history_report(epochs, monitor)
    best = report.groupBy("run_id").agg(
        F.max("best_epoch").alias("best_epoch"),
        F.max(F.when(F.col("epoch") == F.col("best_epoch"), F.col("value"))).alias("best_value"))
    summary = epochs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_epochs"), F.max("epoch").cast("int").alias("last_epoch"),
        F.max("_last").alias("last_logged_at"),
    )
    return summary.join(best, "run_id", "left").select(
        "run_id", "n_epochs", "last_epoch", "best_epoch", "best_value", "last_logged_at")


def top_evidence_stream(spark: SparkSession, source: str, k: int = 5, root: str | None = None,
                        checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per report, the current top-k candidates by each candidate's first score."""
    root, checkpoint = _folders(spark, "evidence_stream", root, checkpoint)
    rows = read_stream(spark, source, "evidence_scores", files_per_batch)
    first = rows.groupBy("report_id", "cand_key").agg(F.min(F.struct("batch_pos", "logit_1")).alias("_f"))
    current = run_keyed(first, ["report_id", "cand_key"], root, checkpoint)
    ranked = rank_scores(current.select("report_id", "cand_key", F.col("_f.logit_1").alias("score")), k)
    return ranked.filter("in_top").select("report_id", "cand_key", "score", "rank")


def document_ingest_stream(spark: SparkSession, source: str, root: str | None = None, checkpoint: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Corpus files appended to a document table once per batch; the latest copy per file wins.

    Each batch appends only its own rows (version b, overwritten on replay),
    so the stored documents are never rewritten; reading resolves repeated
    file ids to the copy with the latest modified_at.
    """
    root, checkpoint = _folders(spark, "document_ingest", root, checkpoint)
    rows = read_stream(spark, source, "corpus_files", files_per_batch).filter(F.col("value").isNotNull())
    docs = rows.select("file_id", "group_name", "file_path", F.col("value").alias("text"), "modified_at",
                       ws_token_count("value").cast("long").alias("n_tokens"))
    run_batches(docs, checkpoint, "append",
                lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{root}/v={batch_id}"))
    return document_table(spark, root)


def document_table(spark: SparkSession, root: str) -> DataFrame:
    """The ingested documents: one row per file_id, its latest modified_at copy."""
    versions = complete_versions(spark, root)
    if not versions:
        raise ValueError(f"no ingested batches under {root}")
    all_rows = spark.read.parquet(*[f"{root}/v={v}" for v in versions])
    best = all_rows.groupBy("file_id").agg(
        F.max(F.struct("modified_at", "group_name", "file_path", "text", "n_tokens")).alias("_d")
    )
    return best.select("file_id", "_d.group_name", "_d.file_path", "_d.text", "_d.n_tokens")

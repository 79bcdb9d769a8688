"""Jobs that merge, catalogue and summarise grid-search results and histories."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import runs as R
from ledgerline.session import work_dir
from ledgerline.sources.tables import load
from ledgerline.sources.writers import latest_version, write_and_reload, write_version


def merged_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.merge_results(load(spark, tables_dir, "run_results"))


def upsert_results(new_rows: DataFrame, table: str) -> DataFrame:
    """Merge ``new_rows`` into the results table kept at ``table`` and return its new version.

    The merge rule is a maximum, so applying the same rows again, or rows in
    any order of batches, leaves the table unchanged.
    """
    cols = [*R.RESULT_KEY, *R.RESULT_METRICS, "written_at"]
    rows, stored = new_rows.select(*cols), latest_version(new_rows.sparkSession, table)
    return write_version(R.merge_results(rows if stored is None else stored.select(*cols).unionByName(rows)), table)


def run_results_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One row per run setting from all result-file snapshots, merged into the table kept at ``table``."""
    return upsert_results(load(spark, tables_dir, "run_results"), table or work_dir(spark, "run_results_table"))


def result_file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset and model parsed from each result file name, with counts and a consistency flag."""
    rows = load(spark, tables_dir, "run_results")
    ds, model = R.parse_result_file(F.col("source_file"))
    rows = rows.withColumn("file_dataset", ds).withColumn("file_model", model)
    return rows.groupBy("source_file").agg(
        F.first("file_dataset").alias("file_dataset"),
        F.first("file_model").alias("file_model"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*R.RESULT_KEY)).alias("n_settings"),
        F.coalesce(
            F.bool_and((F.col("dataset") == F.col("file_dataset")) & (F.col("model") == F.col("file_model"))),
            F.lit(False),
        ).alias("consistent"),
    )


def setting_means(merged: DataFrame) -> DataFrame:
    return merged.groupBy(*R.SETTING).agg(
        F.avg("val_f1").alias("mean_val_f1"),
        F.avg("test_f1").alias("mean_test_f1"),
        F.stddev_samp("test_f1").alias("std_test_f1"),
    )


def best_settings(merged: DataFrame) -> DataFrame:
    means = setting_means(merged)
    order = [F.col("mean_val_f1").desc_nulls_last(), F.col("learning_rate").asc(), F.col("batch_size").asc()]
    return R.best_row(means, ["dataset", "model"], order).select(
        "dataset", "model", "learning_rate", "batch_size", "mean_val_f1", "mean_test_f1", "std_test_f1"
    )


def grid_best_setting(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Best learning rate and batch size per dataset and model by mean validation F1."""
    return write_and_reload(best_settings(merged_results(spark, tables_dir)), "grid_best_setting", path=path)


def best_per_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean test F1 of each seed's best-by-validation run."""
    merged = merged_results(spark, tables_dir).filter(F.col("val_f1").isNotNull())
    order = [F.col("val_f1").desc(), F.col("learning_rate").asc(), F.col("batch_size").asc()]
    picked = R.best_row(merged, ["dataset", "model", "seed"], order)
    return picked.groupBy("dataset", "model").agg(
        F.count(F.lit(1)).alias("n_seeds"), F.avg("test_f1").alias("mean_test_f1")
    )


def seed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation over seeds of test accuracy and F1 per setting."""
    merged = merged_results(spark, tables_dir)
    return merged.groupBy(*R.SETTING).agg(
        F.count(F.lit(1)).alias("n_seeds"),
        F.avg("test_accuracy").alias("acc_mean"), F.stddev_pop("test_accuracy").alias("acc_std"),
        F.avg("test_f1").alias("f1_mean"), F.stddev_pop("test_f1").alias("f1_std"),
    )


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked per dataset by the test F1 of their best validation setting."""
    best = best_settings(merged_results(spark, tables_dir))
    w = Window.partitionBy("dataset").orderBy(F.col("mean_test_f1").desc_nulls_last(), F.col("model").asc())
    top = F.max("mean_test_f1").over(Window.partitionBy("dataset"))
    return best.select(
        "dataset", "model", F.row_number().over(w).cast("int").alias("rank"), "mean_test_f1",
        (top - F.col("mean_test_f1")).alias("gap_to_best"),
    )


def training_history_report(spark: SparkSession, tables_dir: str, monitor: str = "val_macro_f1",
                            direction: str = "max") -> DataFrame:
    """Monitored value per epoch, whether it improves on all earlier epochs, and the best epoch."""
    epochs = R.dedup_epochs(load(spark, tables_dir, "run_history"))
    return R.history_report(epochs, monitor, direction)


def early_stopping_replay(spark: SparkSession, tables_dir: str, patience: int = 7, delta: float = 0.01) -> DataFrame:
    """Epoch at which each logged run would stop under the stance early-stopping rule."""
    epochs = R.dedup_epochs(load(spark, tables_dir, "run_history"))
    return R.stopping_epoch(epochs, patience, delta)


def single_metric_stopping(spark: SparkSession, tables_dir: str,
                           rules: Mapping[str, tuple[str, int]] = R.SINGLE_METRIC_RULES) -> DataFrame:
    """Where each logged run would stop by each one-metric rule, and which epoch's model would be tested."""
    epochs = R.dedup_epochs(load(spark, tables_dir, "run_history"))
    found = [R.single_metric_stop(epochs, metric, patience).select(F.lit(rule).alias("rule"), "*")
             for rule, (metric, patience) in rules.items()]
    return reduce(DataFrame.unionByName, found)

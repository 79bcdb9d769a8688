"""Experiment analysis over grid-search results and training histories.

Result files are rewritten after every run, so the same run setting appears
in many snapshots; ``merge_results`` reduces them to one row per setting
with an order-independent rule (the maximum of a fully ordered struct), which
makes re-merging, partial merges and streaming merges all agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.arrays import let

RESULT_KEY = ["dataset", "model", "seed", "learning_rate", "batch_size"]
RESULT_METRICS = [
    "val_cross_entropy", "val_accuracy", "val_f1", "test_cross_entropy", "test_accuracy", "test_f1",
]
SETTING = ["dataset", "model", "learning_rate", "batch_size"]
# Rule name -> (watched metric, patience) of the sentence tasks.
SINGLE_METRIC_RULES = {"sentiment": ("val_micro_f1", 5), "headline": ("val_macro_f1", 7)}


def merge_results(rows: DataFrame) -> DataFrame:
    """One row per run setting: latest written_at, then largest val_f1, then test_f1.

    NULL sorts lowest in a struct, so a non-null val_f1 beats a null one
    (nulls last); the remaining metrics complete the order, so equal keys
    pick the same row whatever the input order.
    """
    order = F.struct(
        F.col("written_at").alias("written_at"), F.col("val_f1").alias("_v"), F.col("test_f1").alias("_t"),
        *[F.col(m).alias(m) for m in RESULT_METRICS],
    )
    best = rows.groupBy(*RESULT_KEY).agg(F.max(order).alias("_w"))
    return best.select(*RESULT_KEY, *[F.col(f"_w.{m}").alias(m) for m in RESULT_METRICS], F.col("_w.written_at").alias("written_at"))


def parse_result_file(path: Column, ext: str = "xlsx") -> tuple[Column, Column]:
    """(dataset, model) from '.../final_<dataset>_<model>.<ext>'; NULLs when it does not match."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    pat = r"^final_(.+)_([^_]+)\." + ext + "$"
    ok = name.rlike(pat)
    return (
        F.when(ok, F.regexp_extract(name, pat, 1)),
        F.when(ok, F.regexp_extract(name, pat, 2)),
    )


def best_row(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per group in ``order`` (a per-group top-1, planned as a group limit)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_epochs(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the latest logged_at, then the smaller loss."""
    order = F.struct(
        F.col("logged_at").alias("logged_at"), (-F.col("loss")).alias("_neg_loss"),
        *[F.col(c).alias(c) for c in ["loss", "val_loss", "val_micro_f1", "val_macro_f1", "lr"]],
    )
    best = history.groupBy("run_id", "epoch").agg(F.max(order).alias("_w"))
    return best.select(
        "run_id", "epoch",
        *[F.col(f"_w.{c}").alias(c) for c in ["loss", "val_loss", "val_micro_f1", "val_macro_f1", "lr", "logged_at"]],
    )


def history_report(epochs: DataFrame, monitor: str = "val_macro_f1", direction: str = "max") -> DataFrame:
    """Per (run_id, epoch): the monitored value, whether it beats all earlier epochs, best epoch."""
    v = F.col(monitor) if direction == "max" else -F.col(monitor)
    df = epochs.select("run_id", "epoch", F.col(monitor).alias("value"), v.alias("_v"))
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("run_id")
    prev_best = F.max("_v").over(earlier)
    df = df.withColumn(
        "improved",
        F.when(F.col("_v").isNull(), F.lit(False)).otherwise(prev_best.isNull() | (F.col("_v") > prev_best)),
    )
    df = df.withColumn("_top", F.max("_v").over(whole))
    df = df.withColumn("best_epoch", F.min(F.when(F.col("_v") == F.col("_top"), F.col("epoch"))).over(whole))
    return df.select("run_id", F.col("epoch").cast("int"), "value", "improved", F.col("best_epoch").cast("int"))


def stopping_epoch(epochs: DataFrame, patience: int = 7, delta: float = 0.01) -> DataFrame:
    """Epoch at which the stance early-stopping rule would stop each run.

    Each epoch adds one to a counter; it resets when validation loss falls
    by at least ``delta`` below its best, or accuracy or F1 rises by at least
    ``delta`` above theirs; metrics that pass become the new best.  The run
    stops after the first epoch whose counter reaches ``patience``.  Epochs
    of one run are few, so each run's ordered history is folded in one row.
    """
    hist = epochs.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("epoch", "val_loss", "val_micro_f1", "val_macro_f1"))).alias("h")
    )
    inf = float("inf")
    init = F.struct(
        F.lit(inf).alias("bl"), F.lit(-inf).alias("ba"), F.lit(-inf).alias("bf"),
        F.lit(0).alias("cnt"), F.lit(None).cast("int").alias("stop"),
    )

    def merge(st: Column, e: Column) -> Column:
        loss_ok = F.coalesce(e["val_loss"] <= st["bl"] - F.lit(delta), F.lit(False))
        acc_ok = F.coalesce(e["val_micro_f1"] >= st["ba"] + F.lit(delta), F.lit(False))
        f1_ok = F.coalesce(e["val_macro_f1"] >= st["bf"] + F.lit(delta), F.lit(False))
        cnt = F.when(loss_ok | acc_ok | f1_ok, F.lit(0)).otherwise(st["cnt"] + 1)
        running = st["stop"].isNull()
        return F.struct(
            F.when(running & loss_ok, e["val_loss"]).otherwise(st["bl"]).alias("bl"),
            F.when(running & acc_ok, e["val_micro_f1"]).otherwise(st["ba"]).alias("ba"),
            F.when(running & f1_ok, e["val_macro_f1"]).otherwise(st["bf"]).alias("bf"),
            F.when(running, cnt).otherwise(st["cnt"]).alias("cnt"),
            F.when(running & (cnt >= patience), e["epoch"]).otherwise(st["stop"]).alias("stop"),
        )

    last = F.get(F.col("h"), F.size("h") - 1)["epoch"]
    result = let(F.aggregate("h", init, merge), lambda st: F.struct(
        F.coalesce(st["stop"], last).cast("int").alias("stop_epoch"), st["stop"].isNotNull().alias("stopped")))
    return hist.select("run_id", result.alias("r")).select("run_id", "r.stop_epoch", "r.stopped")


def single_metric_stop(epochs: DataFrame, metric: str, patience: int) -> DataFrame:
    """Stop each run once ``patience`` epochs in a row did not beat all earlier values of ``metric``.

    Returns the stopping epoch (the last one if the run never stops) and the
    best epoch and value up to it, null if no epoch has a value.
    """
    by_epoch = Window.partitionBy("run_id").orderBy("epoch")
    before = F.max("value").over(by_epoch.rowsBetween(Window.unboundedPreceding, -1))
    rows = epochs.select("run_id", "epoch", F.col(metric).alias("value"), F.row_number().over(by_epoch).alias("place"))
    rows = rows.withColumn("better", F.col("value").isNotNull() & F.coalesce(F.col("value") > before, F.lit(True)))
    last_better = F.coalesce(F.max(F.when(F.col("better"), F.col("place"))).over(by_epoch), F.lit(0))
    rows = rows.withColumn("waited", F.col("place") - last_better)
    stop = F.min(F.when(F.col("waited") >= patience, F.col("epoch"))).over(Window.partitionBy("run_id"))
    seen = rows.withColumn("stop", stop).filter(F.col("stop").isNull() | (F.col("epoch") <= F.col("stop")))
    out = seen.groupBy("run_id").agg(F.max("epoch").cast("int").alias("stop_epoch"), F.max("stop").isNotNull().alias("stopped"),
                                     F.max(F.when(F.col("better"), F.struct("epoch", "value"))).alias("best"))
    return out.select("run_id", "stop_epoch", "stopped", F.col("best.epoch").cast("int").alias("best_epoch"),
                      F.col("best.value").alias("best_value"))

"""One table of results over all tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.arithmetic import program_answer_evaluation
from ledgerline.plans.experiments import grid_best_setting
from ledgerline.plans.stance import labeller_reply_scoring
from ledgerline.plans.tagging import tag_prediction_scoring
from ledgerline.sources.writers import write_and_reload


def _rows(scores: DataFrame, task: Column, system: Column, **metrics: str) -> DataFrame:
    """One row per metric: its name and the percentage in the column given for it."""
    values = F.array(*[F.struct(F.lit(m).alias("metric"), (F.col(c) * 100).alias("value")) for m, c in metrics.items()])
    return scores.select(task.alias("task"), system.alias("system"), F.explode(values).alias("m")).select("task", "system", "m.*")


def task_scorecard(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Percentages per task, system and metric for tagging, report questions and stance, written as a table."""
    tagging = tag_prediction_scoring(spark, tables_dir).filter("label = 'micro avg'")
    table = _rows(tagging, F.col("task"), F.col("run_id"), f1="f1")
    answers = program_answer_evaluation(spark, tables_dir)
    table = table.unionByName(_rows(answers, F.lit("report_qa"), F.col("run_id"),
                                    execution_accuracy="exe_acc", program_accuracy="prog_acc"))
    table = table.unionByName(_rows(grid_best_setting(spark, tables_dir), F.col("dataset"), F.col("model"), f1="mean_test_f1"))
    table = table.unionByName(_rows(labeller_reply_scoring(spark, tables_dir), F.col("dataset"), F.lit("labeller"), f1="f1_mean"))
    return write_and_reload(table, "task_scorecard", path=path)

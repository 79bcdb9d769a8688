"""Answers to the questions about raw reports, from evidence to executed programs, with a caller's own models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import arithmetic as A
from ledgerline.operators.reports import candidates, distinct_reports
from ledgerline.operators.retrieval import rank_scores
from ledgerline.operators.scoring import Generator, PairModel, generated, pair_scores
from ledgerline.plans.retrieval import contexts_of
from ledgerline.sources.tables import load
from ledgerline.sources.writers import write_and_reload


def report_question_answering(
    spark: SparkSession, tables_dir: str, load_scorer: Callable[[], PairModel], load_generator: Callable[[], Generator],
    batch_size: int = 64, path: str | None = None,
) -> DataFrame:
    """Program and answer for every question, from its report alone.

    ``load_scorer`` gives a function from questions and candidate texts to relevance
    scores, ``load_generator`` one from 'question [SEP] context' to flat programs.
    Ranked evidence, generator inputs and answers are each written as a table, in the new
    folder ``path`` if given, so a later step that fails doesn't cost the models' work.
    Ids whose copies differ and reports without a question or candidates have no row; a
    null program counts as empty.
    """
    def stored(rows: DataFrame, name: str) -> DataFrame:
        return write_and_reload(rows, name, path=path and f"{path}/{name}")

    reports = distinct_reports(load(spark, tables_dir, "reports")).filter(F.col("qa.question").isNotNull())
    # reports differ in length, so candidates are dealt out before the model sees them
    found = candidates(reports).select("id", "cand_key", "question", "text").repartition("id", "cand_key")
    scores = found.select(F.col("id").alias("report_id"), "cand_key",
                          pair_scores(F.col("question"), F.col("text"), load_scorer, batch_size).alias("score"))
    evidence = stored(rank_scores(scores), "ranked_evidence")
    inputs = stored(contexts_of(evidence, reports), "generator_inputs")
    programs = inputs.select("id", "input_text", F.coalesce(
        generated(F.col("input_text"), load_generator, batch_size), F.lit("")).alias("program"))
    tables = A.with_label_rows(reports.select("id", "table")).select("id", F.coalesce("_rows", F.array().cast(A.AGG_TYPE)).alias("_rows"))
    steps = programs.join(tables, "id").withColumn("steps", A.flat_steps(F.col("program")))
    answers = A.execute(steps, "steps", "_rows", "res").select(
        "id", "input_text", "program", "res.valid", "res.answer", F.col("res.number").alias("value"))
    return stored(answers, "answers")

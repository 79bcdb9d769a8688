"""Quality bars and laws of the Spark ML baselines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.grid import apply_classifiers
from ledgerline.plans import datasets as DS
from ledgerline.plans import models


def test_grid_learns_marker_words_and_goes_on_after_a_stop(spark, tmp_path):
    # made up for the test: one of three marker words among 200 others decides the label
    noise = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(15)), lambda i: F.concat(
        F.lit("word"), F.pmod(F.xxhash64("sent_id", i), F.lit(200)).cast("string"))), " ")
    rows = spark.range(1000).withColumnRenamed("id", "sent_id").withColumn("label", F.pmod(F.xxhash64("sent_id"), F.lit(3)).cast("int"))
    marker = F.get(F.array(F.lit("easing"), F.lit("tightening"), F.lit("steady")), F.col("label"))
    rows = rows.select("sent_id", F.lit("made-up").alias("dataset"), F.concat_ws(" ", noise, marker).alias("sentence"),
                       F.lit(2000).alias("year"), "label")
    rows.write.parquet(str(tmp_path / "stance_rows.parquet"))
    results, saved = str(tmp_path / "results"), str(tmp_path / "classifiers")
    runs = models.stance_grid_search(spark, str(tmp_path), results, saved)
    assert runs.count() == 48
    assert runs.agg(F.max("test_f1")).first()[0] >= 0.9
    again = models.stance_grid_search(spark, str(tmp_path), results)
    assert again.count() == 48
    found = models.stance_batch_inference(spark, str(tmp_path), saved).join(rows.select("sent_id", F.col("label").alias("gold")), "sent_id")
    assert found.count() == 1000 and found.filter("label = gold").count() >= 900
    index = models.stance_index_by_year(spark, str(tmp_path), saved).first()
    shares = {r["gold"]: r["count"] for r in found.groupBy("gold").count().collect()}
    assert index["n_sentences"] == 1000 and index["gold_index"] == pytest.approx((shares[1] - shares[0]) / 1000)


@pytest.mark.parametrize("job, splits", [(models.sentiment_classifier_eval, DS.sentiment_splits),
                                         (models.headline_classifier_eval, DS.headline_splits)])
def test_sentence_classifiers_beat_the_majority_label(spark, mid_dir, job, splits):
    out = {r["split"]: r for r in job(spark, mid_dir).collect()}
    s = splits(spark, mid_dir)
    top = s.filter("split = 'train'").groupBy("label").count().orderBy(F.col("count").desc(), "label").first()["label"]
    test = s.filter("split = 'test'")
    majority_accuracy = test.filter(F.col("label") == top).count() / test.count()
    assert out["test"]["accuracy"] > majority_accuracy


def test_batch_inference_laws(spark, mid_dir):
    a = models.stance_batch_inference(spark, mid_dir)
    rows = a.collect()
    assert len(rows) == len({r["sent_id"] for r in rows})
    assert all(1 / 3 - 1e-9 <= r["confidence"] <= 1 + 1e-9 and r["label"] in (0, 1, 2) for r in rows)


def test_evidence_scorer_matches_tfidf_on_held_out_reports(spark, mid_dir):
    from ledgerline.operators.datasets import split_exact
    from ledgerline.operators.reports import candidates, distinct_reports, gold_keys
    from ledgerline.operators.retrieval import rank_scores, recall_at, tfidf_scores

    trained = models.evidence_scorer_training(spark, mid_dir).first()
    reps = distinct_reports(spark.read.parquet(f"{mid_dir}/reports.parquet")).filter(F.col("qa").isNotNull())
    held = reps.join(split_exact(reps.select("id"), "id", 42, [("train", 0.8)], "heldout"), "id").filter(
        "split = 'heldout'").drop("split")
    tf = tfidf_scores(candidates(held)).select(F.col("id").alias("report_id"), "cand_key", "score")
    base = recall_at(rank_scores(tf), gold_keys(held)).first()
    assert trained["n_questions"] == base["n_questions"]
    assert trained["recall_at_3"] >= base["recall_at_3"]

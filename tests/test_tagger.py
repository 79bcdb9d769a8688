"""The token tagger: sums of slopes, and what several tasks learn together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators import tagger


def test_slopes_add_up_for_rare_and_common_features():
    rng = np.random.default_rng(1)
    features = np.minimum(rng.geometric(0.02, (300, tagger.KINDS)), 400)  # some come often, some once
    errors = rng.normal(size=(300, 5)).astype(np.float32)
    want = np.zeros((401, 5))
    np.add.at(want, features.ravel(), np.repeat(errors, tagger.KINDS, axis=0))
    found, sums = tagger.sums_by_feature(features, errors)
    assert sorted(set(features.ravel())) == list(found)
    np.testing.assert_allclose(sums, want[found], atol=1e-4)


def test_tasks_learn_a_large_tag_set_together(spark, monkeypatch):
    # made-up sentences: each of 150 words has its own tag, numbers take theirs from the word before
    monkeypatch.setattr(tagger, "TASK_TOKENS", 4000)
    word = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda k: F.pmod(F.xxhash64("sent_id", k), F.lit(150)).cast("int"))
    rows = spark.range(3000).select(F.col("id").alias("sent_id"), word.alias("w")).select(
        "sent_id", F.lit("numeric").alias("task"), F.when(F.col("sent_id") % 5 == 0, "test").otherwise("train").alias("split"),
        F.flatten(F.transform("w", lambda w: F.array(F.concat(F.lit("word"), w.cast("string")), F.lit("12.5")))).alias("tokens"),
        F.flatten(F.transform("w", lambda w: F.array(w, w % 2))).alias("tags"))
    weights = tagger.fit_tagger(rows.filter("split = 'train'"))
    assert weights.shape == (tagger.BUCKETS + 1, 150)
    found = tagger.tag_sentences(rows.filter("split = 'test'"), weights).join(rows.select("sent_id", "tags"), "sent_id").collect()
    assert len(found) == 600 and all(r["gold"] == r["tags"] and len(r["pred"]) == 20 for r in found)
    assert np.mean([g == p for r in found for g, p in zip(r["gold"], r["pred"])]) > 0.9
    stored = tagger.weight_table(spark, weights)
    assert stored.count() == tagger.BUCKETS + 1 and len(stored.first()["weights"]) == 150


def test_a_tagger_without_training_sentences_gives_no_entities(spark):
    rows = spark.createDataFrame([(1, "entity", "test", ["a", "b"], [1, 0]), (2, "entity", "test", [], [])],
                                 "sent_id long, task string, split string, tokens array<string>, tags array<int>")
    weights = tagger.fit_tagger(rows.filter("split = 'train'"))
    assert [r["pred"] for r in tagger.tag_sentences(rows, weights).orderBy("sent_id").collect()] == [[0, 0], []]

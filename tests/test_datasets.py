"""Split exactness, partition independence, batches and label rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.hashing import global_position, seeded_hash
from ledgerline.operators import datasets as D
from ledgerline.plans import datasets


def test_global_position_is_a_permutation_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = global_position(df, seeded_hash(F.lit(7), "k"), "k", bucket_bits=6, out="pos")
    b = global_position(df.repartition(13), seeded_hash(F.lit(7), "k"), "k", bucket_bits=3, out="pos")
    ra = dict(a.select("k", "pos").collect())
    rb = dict(b.select("k", "pos").collect())
    assert ra == rb
    assert sorted(ra.values()) == list(range(5000))


@pytest.mark.parametrize("n", [0, 1, 7, 10, 101])
def test_exact_cut_sizes(spark, n):
    df = spark.range(0, n).withColumnRenamed("id", "k")
    out = D.split_80_10_10(df, "k", 3)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts.get("train", 0) == math.floor(0.8 * n)
    assert counts.get("validation", 0) == math.floor(0.9 * n) - math.floor(0.8 * n)
    assert counts.get("test", 0) == n - math.floor(0.9 * n)


def test_sentiment_splits_cover_kept_rows_once(spark, mid_dir):
    out = datasets.sentiment_splits(spark, mid_dir)
    assert out.count() == out.select("row_no").distinct().count()
    kept = spark.read.parquet(f"{mid_dir}/sentiment_rows.parquet").na.drop(subset=["sentences", "labels"])
    assert out.count() == kept.select("sentences").distinct().count()


def test_unknown_label_fails_the_job(spark):
    df = spark.createDataFrame([("good",), ("positive",)], "l string")
    with pytest.raises(Exception, match="unknown label"):
        df.select(D.encode_labels(F.col("l"), D.SENTIMENT_LABELS)).collect()


def test_epoch_batches_drop_the_last_batch_even_when_full(spark):
    df = spark.range(0, 8).withColumnRenamed("id", "sent_id")
    train = D.epoch_batches(df, "sent_id", 4, 1, [0, 1], training=True).collect()
    assert len(train) == 2 * 4 and {r["batch"] for r in train} == {0}
    infer = D.epoch_batches(df, "sent_id", 3, 1, [0], training=False).collect()
    sizes = sorted(sum(1 for r in infer if r["batch"] == b) for b in {r["batch"] for r in infer})
    assert sizes == [2, 3, 3]


def test_recurrent_cleanup_rules(spark):
    # made-up sentence exercising every rule
    df = spark.createDataFrame([("Rates, rose.—thenâ€ fell;   sharply\nnow (a-b)",)], "s string")
    out = df.select(D.recurrent_clean(F.col("s"))).first()[0]
    assert out == "Rates rose then fell  sharply now ab"

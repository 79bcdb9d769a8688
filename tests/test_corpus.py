"""Corpus cleanup, profile estimates, block packing and masking laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import ws_token_count
from ledgerline.operators import corpus as C
from ledgerline.plans import corpus


def test_cleanup_steps(spark):
    # made-up text with markup, fillers and runs of spaces
    df = spark.createDataFrame([("  a <b>bold</b> . . . . . . x  * * * * * *y\t<c\n>  ",)], "t string")
    assert df.select(C.clean_text(F.col("t"))).first()[0] == "a bold x y\t<c\n>"
    assert df.select(C.clean_text(F.col("t"), ["fillers"])).first()[0] == "  a <b>bold</b>  x  y\t<c\n>  "


def test_blocks_follow_the_token_law(spark, mid_dir):
    blocks = corpus.corpus_blocks(spark, mid_dir)
    per_file = dict(blocks.groupBy("file_id").count().collect())
    docs = spark.read.parquet(f"{mid_dir}/corpus_files.parquet").select("file_id", ws_token_count("value").alias("n"))
    for r in docs.collect():
        assert per_file.get(r["file_id"], 0) == (r["n"] or 0) // 510
    assert blocks.filter(F.size("tokens") != 512).count() == 0


def test_masking_laws(spark, mid_dir):
    ex = corpus.mlm_masked_examples(spark, mid_dir, seed=3)
    blocks = corpus.corpus_blocks(spark, mid_dir)
    j = ex.join(blocks, ["file_id", "block_idx"])
    bad = j.filter(~F.forall(F.arrays_zip("input_tokens", "labels", "tokens"),
                             lambda z: z["labels"].isNotNull() | (z["input_tokens"] == z["tokens"])))
    assert bad.count() == 0
    assert j.filter((F.size("input_tokens") != 512) | (F.size("labels") != 512)).count() == 0
    assert j.filter(F.get("labels", 0).isNotNull() | F.get("labels", 511).isNotNull()).count() == 0


def test_quantiles_are_within_rank_error(spark, mid_dir):
    q = {r["group_name"]: r for r in corpus.corpus_length_quantiles(spark, mid_dir).collect()}
    docs = spark.read.parquet(f"{mid_dir}/corpus_files.parquet").filter(F.col("value").isNotNull())
    lengths = {}
    for r in docs.select("group_name", ws_token_count("value").alias("n")).collect():
        lengths.setdefault(r["group_name"], []).append(r["n"])
    for g, xs in lengths.items():
        xs.sort()
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            import math

            rank = max(1, math.ceil(p * len(xs)))
            lo, hi = max(1, rank - math.floor(0.01 * len(xs))), min(len(xs), rank + math.floor(0.01 * len(xs)))
            assert q[g][col] in xs[lo - 1:hi]


def test_distinct_estimate_within_five_percent(spark, mid_dir):
    est = {r["group_name"]: r["distinct_est"] for r in corpus.corpus_distinct_words(spark, mid_dir).collect()}
    docs = spark.read.parquet(f"{mid_dir}/corpus_files.parquet").filter(F.col("value").isNotNull())
    exact = docs.select("group_name", F.explode(F.split("value", "[ \t\r\n]+")).alias("t")).filter("t != ''")
    for r in exact.groupBy("group_name").agg(F.count_distinct("t").alias("n")).collect():
        assert est[r["group_name"]] == pytest.approx(r["n"], rel=0.05)

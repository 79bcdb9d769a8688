"""Worked examples and laws of jobs; all rows here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.runs import single_metric_stop
from ledgerline.plans import corpus, experiments, generator, retrieval
from ledgerline.sources.writers import latest_version


def _tables(spark, folder, **rows):
    from ledgerline.sources.tables import SCHEMAS

    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)


def _tagging_tables(spark, folder):
    return _tables(
        spark, folder,
        tagged_sentences=[(1, "entity", "test", 1, 0, ["in", "New", "York"], [0, 5, 6]),
                          (2, "entity", "test", 1, 1, ["it", "fell"], [0, 0]),
                          (3, "numeric", "test", 1, 2, ["cost", "1,250", "(12)"], [0, 1, 0])],
        tag_predictions=[(1, "a", [0, 5, 0]), (1, "a", [0, 5, 0]), (2, "a", [0, 0, -100]), (2, "quiet", [0, 0]),
                         (3, "a", [0, 1, 1]), (9, "a", [0]), (2, "a", [0])])


def test_single_metric_stop(spark):
    runs = [("a", i + 1, v) for i, v in enumerate([0.5, 0.6, 0.6, 0.4, 0.9])] + [("b", 1, None), ("b", 2, 0.1), ("c", 1, None)]
    got = single_metric_stop(spark.createDataFrame(runs, "run_id string, epoch int, m double"), "m", 2)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 4, True, 2, 0.6), ("b", 2, False, 2, 0.1), ("c", 1, False, None, None)]


def test_results_table_and_blocks_survive_reruns(spark, mid_dir, tmp_path):
    table = str(tmp_path / "results")
    first = experiments.run_results_upsert(spark, mid_dir, table).collect()
    experiments.run_results_upsert(spark, mid_dir, table)
    assert sorted(latest_version(spark, table).collect()) == sorted(first)
    blocks = str(tmp_path / "blocks")
    first = corpus.mlm_corpus_blocks(spark, mid_dir, path=blocks).count()
    assert corpus.mlm_corpus_blocks(spark, mid_dir, path=blocks).count() == first == latest_version(spark, blocks).count()


def test_window_coverage_matches_a_plain_count(spark, mid_dir):
    gold = {r["id"]: [g["text"] for g in (r["qa"]["gold_inds"] or [])] if r["qa"] else []
            for r in retrieval._reports(spark, mid_dir).collect()}
    windows = {(r["id"], r["start"]): r["text"] for r in retrieval.sliding_passages(spark, mid_dir).collect()}
    got = {(r["id"], r["start"]): (r["n_gold"], r["positive"]) for r in retrieval.passage_coverage(spark, mid_dir).collect()}
    expected = {k: sum(g is not None and g in text for g in gold[k[0]]) for k, text in windows.items()}
    assert got == {k: (n, n == len(gold[k[0]])) for k, n in expected.items()}
    for r in retrieval.sliding_window_inputs(spark, mid_dir, seed=3).collect():
        own = {s: v for (i, s), v in got.items() if i == r["id"]}
        assert own[r["start"]] == (r["n_gold"], r["positive"])
        if not r["positive"]:
            most = max(n for n, _ in own.values())
            assert not any(p for _, p in own.values()) and r["start"] == min(s for s, (n, _) in own.items() if n == most)


def test_piece_offsets_have_no_gaps(spark, small_dir):
    rows = retrieval.generator_input_pieces(spark, small_dir).groupBy("id", "mode").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("offset").alias("d"), F.max("offset").alias("last"))
    assert rows.count() > 0 and rows.filter("n != d or last != n - 1").count() == 0


def test_target_ids_point_at_input_words(spark, mid_dir):
    reserved = len(generator.RESERVED)
    texts = {r["id"]: r["input_text"].split(" ") for r in retrieval.generator_inputs(spark, mid_dir).filter("mode = 'gold'").collect()}
    rows = generator.program_target_encoding(spark, mid_dir).collect()
    assert rows
    for r in rows:
        for token, place in zip(r["tokens"], r["target_ids"]):
            if place >= reserved and token == r["operands"][place - reserved]:
                words = texts[r["id"]][max(place - reserved - 1, 0):]
                assert token.split(" ")[0] in " ".join(words[:2])
            assert r["option_mask"][place] == 1
    assert generator.program_target_encoding(spark, mid_dir, max_len=5).filter(F.size("tokens") > 5).count() == 0

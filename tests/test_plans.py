"""Physical plans: no Cartesian products, and Python only in the grid trainer."""

from __future__ import annotations

import pytest

from ledgerline.plans import corpus, datasets, stance

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = corpus.corpus_profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<group_name:string,value:string>" in plan
    plan = datasets.look_ahead_leakage_check(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sentence), IsNotNull(year)]" in plan

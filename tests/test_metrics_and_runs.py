"""Worked cases of the classification metrics and the run-analysis rules."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerline.operators import runs as R


def test_merge_results_rule_is_order_independent(spark):
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    base = ("d", "m", 1, 1e-5, 8, 0.5, 0.5)
    rows = [
        (*base, 0.60, 0.5, 0.5, 0.70, t1),
        (*base, 0.50, 0.5, 0.5, None, t2),
        (*base, 0.55, 0.5, 0.5, 0.10, t2),
    ]
    schema = ("dataset string, model string, seed int, learning_rate double, batch_size int, "
              "val_cross_entropy double, val_accuracy double, val_f1 double, test_cross_entropy double, "
              "test_accuracy double, test_f1 double, written_at timestamp")
    one = R.merge_results(spark.createDataFrame(rows, schema)).collect()
    again = R.merge_results(spark.createDataFrame(rows[::-1] + rows, schema).repartition(3)).collect()
    assert len(one) == 1 and one == again
    assert one[0]["val_f1"] == 0.55 and one[0]["test_f1"] == 0.10


def test_early_stopping_rule(spark):
    # a made-up history: loss improves twice, then nothing passes the 0.01 margin for 7 epochs
    hist = [("r", 1, 1.0, 0.5, 0.5), ("r", 2, 0.9, 0.5, 0.5)] + [("r", e, 0.895, 0.505, 0.505) for e in range(3, 12)]
    df = spark.createDataFrame(hist, "run_id string, epoch int, val_loss double, val_micro_f1 double, val_macro_f1 double")
    r = R.stopping_epoch(df).first()
    assert r["stopped"] and r["stop_epoch"] == 9


def test_history_report_marks_improvements(spark):
    df = spark.createDataFrame(
        [("r", 1, 0.5), ("r", 2, None), ("r", 3, 0.4), ("r", 4, 0.6), ("r", 5, 0.6)],
        "run_id string, epoch int, val_macro_f1 double",
    )
    rows = sorted(R.history_report(df).collect(), key=lambda r: r["epoch"])
    assert [r["improved"] for r in rows] == [True, False, False, True, False]
    assert {r["best_epoch"] for r in rows} == {4}

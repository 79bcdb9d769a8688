"""Streaming jobs: a stop and restart over growing input gives the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import runs as R
from ledgerline.plans.stance import decoded_replies
from ledgerline.streaming import jobs as S
from tests.compare import normalised


def _stage(spark, src_dir, table, folder, parts):
    """Copy a table into ``parts`` files of a fresh folder, in arrival order (made-up arrival for the test)."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    order = {"run_results": "written_at", "labeller_replies": "received_at", "evidence_scores": "batch_pos",
             "corpus_files": "modified_at", "run_history": "logged_at"}[table]
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(1, parts + 1)]


def _arrive(table, staged, dest, upto):
    """Link the first ``upto`` staged files into the watched folder as '<table>-<part>.parquet'."""
    for src in staged[:upto]:
        target = os.path.join(dest, f"{table}-{os.path.basename(src)}.parquet")
        for f in os.listdir(src):
            if f.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(src, f), target)


def test_results_stream_restart_matches_batch_merge(spark, mid_dir):
    base = tempfile.mkdtemp(prefix="stream-test-")
    staged = _stage(spark, mid_dir, "run_results", f"{base}/staged", 3)
    watched = f"{base}/in"
    os.makedirs(watched)
    kw = dict(root=f"{base}/table", checkpoint=f"{base}/ck")
    _arrive("run_results", staged, watched, 1)
    S.results_upsert_stream(spark, watched, **kw)
    _arrive("run_results", staged, watched, 3)
    final = S.results_upsert_stream(spark, watched, **kw)
    expected = R.merge_results(spark.read.parquet(f"{mid_dir}/run_results.parquet"))
    cols = [*R.RESULT_KEY, "val_f1", "test_f1", "written_at"]
    assert normalised(final.select(*cols).collect()) == normalised(expected.select(*cols).collect())


def test_reply_stream_restart_counts_each_reply_once(spark, mid_dir):
    base = tempfile.mkdtemp(prefix="stream-test-")
    staged = _stage(spark, mid_dir, "labeller_replies", f"{base}/staged", 2)
    watched = f"{base}/in"
    os.makedirs(watched)
    kw = dict(root=f"{base}/table", checkpoint=f"{base}/ck")
    _arrive("labeller_replies", staged, watched, 1)
    S.reply_counts_stream(spark, watched, **kw)
    # the first file arrives again under a new name: its replies must not count twice
    first = staged[0]
    for f in os.listdir(first):
        if f.endswith(".parquet"):
            os.link(os.path.join(first, f), os.path.join(watched, "labeller_replies-again.parquet"))
    _arrive("labeller_replies", staged, watched, 2)
    final = S.reply_counts_stream(spark, watched, **kw)
    d = decoded_replies(spark, mid_dir)
    expected = d.groupBy("dataset", "seed").agg(
        F.count(F.lit(1)).alias("n_replies"), F.count(F.when(F.col("pred") == F.col("true_label"), 1)).alias("n_correct"))
    assert normalised(final.select("dataset", "seed", "n_replies", "n_correct").collect()) == normalised(expected.collect())


def test_document_ingest_keeps_latest_copy(spark, mid_dir):
    base = tempfile.mkdtemp(prefix="stream-test-")
    staged = _stage(spark, mid_dir, "corpus_files", f"{base}/staged", 2)
    watched = f"{base}/in"
    os.makedirs(watched)
    kw = dict(root=f"{base}/table", checkpoint=f"{base}/ck")
    _arrive("corpus_files", staged, watched, 1)
    S.document_ingest_stream(spark, watched, **kw)
    _arrive("corpus_files", staged, watched, 2)
    final = S.document_ingest_stream(spark, watched, **kw)
    src = spark.read.parquet(f"{mid_dir}/corpus_files.parquet").filter(F.col("value").isNotNull())
    assert final.count() == src.select("file_id").distinct().count()


def test_history_stream_over_many_batches_matches_the_whole_table(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(S, "WHOLE_EVERY", 3)
    base = tempfile.mkdtemp(prefix="stream-test-")
    staged = _stage(spark, mid_dir, "run_history", f"{base}/staged", 5)
    watched = f"{base}/in"
    os.makedirs(watched)
    kw = dict(root=f"{base}/table", checkpoint=f"{base}/ck", files_per_batch=1)
    for upto in (2, 5):
        _arrive("run_history", staged, watched, upto)
        final = S.history_stream(spark, watched, **kw)
    log = spark.read.parquet(f"{mid_dir}/run_history.parquet")
    report = R.history_report(R.dedup_epochs(log)).filter("epoch = best_epoch").select("run_id", "best_epoch", "value")
    seen = log.groupBy("run_id").agg(F.countDistinct("epoch"), F.max("epoch"), F.max("logged_at").alias("last"))
    expected = seen.join(report, "run_id", "left").select("run_id", "count(DISTINCT epoch)", "max(epoch)", "best_epoch", "value", "last")
    assert normalised(final.collect()) == normalised(expected.collect())


def test_a_batch_stores_only_what_it_changed(spark, monkeypatch):
    monkeypatch.setattr(S, "WHOLE_EVERY", 4)
    base = tempfile.mkdtemp(prefix="stream-test-")
    watched = f"{base}/in"
    os.makedirs(watched)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.SCHEMAS["evidence_scores"])
    kw = dict(root=f"{base}/table", checkpoint=f"{base}/ck", files_per_batch=1)
    for batch in range(6):  # one new report in each batch, and an earlier place for the first candidate in the third
        rows = [(batch, f"r{batch}", "text_0", 0.0, float(batch), 10 + batch)]
        rows += [(9, "r0", "text_0", 0.0, 7.0, 1)] if batch == 2 else []
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/staged/part{batch}")
        _arrive("evidence_scores", [f"{base}/staged/part{b}" for b in range(batch + 1)], watched, batch + 1)
        final = S.top_evidence_stream(spark, watched, **kw)
    stored = [spark.read.parquet(f"{base}/table/v={v}").count() for v in range(6)]
    assert stored == [1, 1, 2, 4, 1, 1]
    assert {r.report_id: r.score for r in final.collect()} == {"r0": 7.0, **{f"r{b}": float(b) for b in range(1, 6)}}

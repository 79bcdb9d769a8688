"""Retrieval jobs checked against brute-force versions and their laws."""

from __future__ import annotations

import collections
import math
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.retrieval import tfidf_by_report, tfidf_scores
from ledgerline.plans import retrieval


def _terms(s):
    return re.findall(r"(?u)\b\w\w+\b", (s or "").lower())


def test_tfidf_matches_brute_force(spark, mid_dir):
    cands = retrieval.evidence_candidates(spark, mid_dir).collect()
    got = {(r["id"], r["cand_key"]): r["score"] for r in retrieval.tfidf_evidence_scores(spark, mid_dir).collect()}
    by = collections.defaultdict(list)
    for r in cands:
        by[r["id"]].append(r)
    assert len(got) == len(cands)
    for rid, rows in by.items():
        docs = [collections.Counter(_terms(r["text"])) for r in rows]
        df = collections.Counter(t for d in docs for t in d)
        idf = {t: math.log((1 + len(docs)) / (1 + c)) + 1 for t, c in df.items()}
        qv = {t: c * idf[t] for t, c in collections.Counter(_terms(rows[0]["question"])).items() if t in idf}
        qn = math.sqrt(sum(v * v for v in qv.values()))
        for r, d in zip(rows, docs):
            dv = {t: c * idf[t] for t, c in d.items()}
            dn = math.sqrt(sum(v * v for v in dv.values()))
            exp = sum(v * qv.get(t, 0.0) for t, v in dv.items()) / (dn * qn) if dn and qn else 0.0
            assert abs(got[(rid, r["cand_key"])] - exp) < 1e-9


def test_recall_grows_with_k(spark, mid_dir):
    for job in (retrieval.retrieval_recall, retrieval.tfidf_retrieval_recall):
        r = job(spark, mid_dir).first()
        assert 0.0 <= r["recall_at_3"] <= r["recall_at_5"] <= 1.0


def test_generator_context_respects_budget(spark, mid_dir):
    rows = retrieval.generator_context(spark, mid_dir).collect()
    assert rows
    for r in rows:
        assert 1 <= len(r["context_keys"]) <= 3
        assert " [SEP] " in r["input_text"]


def test_sliding_windows_start_rule(spark):
    # made-up full text of 7 words: with size 4 and stride 3 the windows start at 0 and 3
    df = spark.createDataFrame([("a b c d e f g",)], "raw_text string").withColumn("id", F.lit("r"))
    out = retrieval._windows(df, 4, 3).orderBy("start").collect()
    assert [r["start"] for r in out] == [0, 3]
    assert [r["text"] for r in out] == ["a b c d", "d e f g"]


def test_training_pairs_sample_three_negatives_per_positive(spark, mid_dir):
    pairs = retrieval.training_pairs(spark, mid_dir)
    pos = pairs.filter("label = 1").count()
    neg = pairs.filter("label = 0").count()
    all_neg = retrieval.training_pairs(spark, mid_dir, mode="all").filter("label = 0").count()
    assert neg == min(3 * pos, all_neg)
    again = retrieval.training_pairs(spark, mid_dir).filter("label = 0").select("id", "cand_key")
    assert again.exceptAll(pairs.filter("label = 0").select("id", "cand_key")).count() == 0


def test_cosines_are_fitted_inside_each_report(spark):
    lists = spark.createDataFrame(
        [("a", "net income rose", [("text_0", "net income"), ("text_1", "net loss"), ("text_2", None)]),
         ("b", None, [("text_0", "net income")]), ("c", "income", [])],
        "id string, question string, candidates array<struct<cand_key: string, text: string>>")
    scored = tfidf_by_report(lists)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()  # no report is shuffled or sorted for it
    got = {(r["id"], r["cand_key"]): r["score"] for r in scored.collect()}
    net, rare = math.log(4 / 3) + 1, math.log(4 / 2) + 1
    assert got == pytest.approx({("a", "text_0"): 1.0, ("a", "text_1"): net * net / (net * net + rare * rare), ("a", "text_2"): 0.0, ("b", "text_0"): 0.0})
    rows = lists.select("id", "question", F.inline("candidates"))
    assert {(r["id"], r["cand_key"]): r["score"] for r in tfidf_scores(rows).collect()} == pytest.approx(got)


def test_texts_with_the_same_terms_tie_in_any_order(spark):
    words = [f"term{k}" for k in range(40)]
    texts = [("text_0", " ".join(words)), ("text_1", " ".join(words[::-1])), *((f"text_{k}", " ".join(words[k::k])) for k in range(2, 9))]
    lists = spark.createDataFrame([("a", " ".join(words[5:25]), texts)],
                                  "id string, question string, candidates array<struct<cand_key: string, text: string>>")
    scores = {r["cand_key"]: r["score"] for r in tfidf_by_report(lists).collect()}
    assert scores["text_0"] == scores["text_1"] > 0

"""Inference with a caller's model, selection of scorers, word-vector vocabularies, tokenizers, pooled pieces, token loss and file readers."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import models, tokens
from ledgerline.operators.scoring import classify
from ledgerline.operators.vocabulary import encode_words, word_list
from ledgerline.plans.corpus import corpus_pieces
from ledgerline.plans.stance import document_policy_stance, model_stance_labels


def by_length():
    """A made-up classifier that scores a text by its length and by its vowels."""
    def load():
        return lambda texts: [[len(t) / 10, sum(c in "aeiou" for c in t), 1.0] for t in texts]

    return load


def test_labels_dont_depend_on_batches(spark):
    texts = ["", None, "aaa", "bcdfg" * 9, "x", "éaé"] * 7
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = [sorted(tuple(r) for r in classify(rows.repartition(n), "text", by_length(), size).collect()) for n, size in ((1, 1), (3, 5), (7, 1000))]
    assert found[0] == found[1] == found[2]
    for _, text, label, confidence in found[0]:
        scores = by_length()()([text or ""])[0]
        assert label == scores.index(max(scores))
        assert confidence == pytest.approx(math.exp(max(scores)) / sum(map(math.exp, scores)))


def test_stances_of_sentences_and_documents(spark, small_dir):
    labels = model_stance_labels(spark, small_dir, by_length())
    assert labels.count() == spark.read.parquet(f"{small_dir}/stance_rows.parquet").filter("sentence is not null").count()
    for r in document_policy_stance(spark, small_dir, by_length()).collect():
        assert r.stance == pytest.approx((r.n_hawkish - r.n_dovish) / r.n_sentences) and 1 / 3 <= r.mean_confidence <= 1


def test_the_scorer_with_the_best_recall_is_selected(spark):
    """One setting leaves no weights at all, so its ranking is that of the candidates' order."""
    rows = [(f"r{i}", f"text_{k}", float(k == 7) + 0.1 * (k % 3), float(k == 7)) for i in range(12) for k in range(8)]
    pairs = spark.createDataFrame(rows, "id string, cand_key string, signal double, label double")
    gold = pairs.filter("label = 1").select("id", "cand_key")
    model, ratings = models.select_pair_scorer(pairs, pairs, ["signal"], models.RecallEvaluator(gold), [(10.0, 1.0), (0.01, 0.0)])
    assert ratings == [0.0, 1.0]
    assert model.stages[1].coefficients[0] > 0


def test_words_are_encoded_in_their_order(spark):
    rows = spark.createDataFrame([(1, ["b", "a", "b", None, "zz"]), (2, []), (3, ["a"] * 500)], "id int, words array<string>")
    listed = spark.createDataFrame([("a", 7), ("b", 1 << 20), ("a", 9)], "token string, token_id int")
    got = {r.id: r.ids for r in encode_words(rows, "id", "words", listed).collect()}
    assert got == {1: [1 << 20, 7, 1 << 20, 1, 1], 2: [], 3: [7] * 500}


def test_odd_rows_are_encoded_by_their_key(spark):
    """Rows without a key get no ids, and rows that share a key get those of all its words by place."""
    rows = spark.createDataFrame([(None, ["a"]), (1, ["a", "b"]), (1, ["b"]), (2, None)], "id int, words array<string>")
    listed = spark.createDataFrame([("a", 7), ("b", 8)], "token string, token_id int")
    got = sorted((r.id or 0, r.words or [], r.ids) for r in encode_words(rows, "id", "words", listed).collect())
    assert got == [(0, ["a"], []), (1, ["a", "b"], [7, 8, 8]), (1, ["b"], [7, 8, 8]), (2, [], [])]


def test_word_ids_return_to_their_rows_without_a_shuffle(spark):
    rows = spark.createDataFrame([(1, ["a", "b"])], "id int, words array<string>")
    listed = spark.createDataFrame([("a", 7)], "token string, token_id int")
    plan = encode_words(rows, "id", "words", listed)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" not in plan


def test_a_million_words_are_numbered_and_joined(spark):
    listed = word_list(spark.range(1_000_000).select(F.format_string("w%07d", "id").alias("token")))
    rows = spark.createDataFrame([(1, ["w0999999", "w0000000", "w0123456", "none"])], "id int, words array<string>")
    assert encode_words(rows, "id", "words", listed, unknown=-1).first()["ids"] == [999_999, 0, 123_456, -1]


def test_pieces_equal_direct_tokenization(spark, small_dir):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = corpus_pieces(spark, small_dir).groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("word_idx", "piece_idx", "piece"))).alias("p"))
    texts = {r.file_id: r.value for r in spark.read.parquet(f"{small_dir}/corpus_files.parquet").collect()}
    for r in found.collect():
        words = [w for w in texts[r.file_id].replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w]
        assert [p.piece for p in r.p] == [t for w in words for t in direct.encode(w, add_special_tokens=False).tokens]


def test_a_tokenizer_sees_each_word_once(spark):
    words = tokens.word_table(spark.createDataFrame([(1, "to be or not to be"), (2, "to")], "id int, text string"), "id", "text")
    seen = spark.sparkContext.accumulator(0)

    def load():
        def cut(texts):
            seen.add(len(texts))
            return [list(t) for t in texts]
        return cut

    assert tokens.piece_table(words, "id", tokens.library_pieces(load)).count() == 15
    assert seen.value == 4

"""File readers and the word / piece tables."""

from __future__ import annotations

import json
import os
import tempfile

from ledgerline.operators import tokens


def test_word_and_piece_tables_round_trip(spark):
    df = spark.createDataFrame([(1, "Profit  rose\tsharply"), (2, "")], "id long, text string")
    words = tokens.word_table(df, "id", "text")
    assert [(r["word_idx"], r["word"]) for r in words.orderBy("word_idx").collect()] == [
        (0, "Profit"), (1, "rose"), (2, "sharply")]
    text = tokens.detokenize(tokens.piece_table(words, "id"), "id").first()
    assert text["text"] == "Profit rose sharply"

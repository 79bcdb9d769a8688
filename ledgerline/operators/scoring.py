"""Batch inference with a caller's own models: sentence classifiers, relevance scorers and text generators.

The caller passes a function that loads the model.  Each Python worker calls it once
and then scores its rows in batches, so large models are neither sent with every task
nor loaded for every row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from ledgerline.functions.arrays import let
from ledgerline.operators.metrics import argmax_first

Model = Callable[[list[str]], Sequence[Sequence[float]]]
PairModel = Callable[[list[str], list[str]], Sequence[float]]
Generator = Callable[[list[str]], Sequence[str]]


def class_scores(text: Column, load_model: Callable[[], Model], batch_size: int = 64) -> Column:
    """The model's score for every class, as array<double>."""
    def load() -> Callable[[np.ndarray], np.ndarray]:
        model = load_model()
        return lambda texts: np.asarray(model([str(t) for t in texts]), dtype=np.float64)

    return predict_batch_udf(load, return_type=ArrayType(DoubleType()), batch_size=batch_size)(text)


def pair_scores(question: Column, text: Column, load_model: Callable[[], PairModel], batch_size: int = 64) -> Column:
    """The model's score for each question and text, as double; nulls count as empty."""
    def load() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        model = load_model()
        return lambda questions, texts: np.asarray(model([str(q) for q in questions], [str(t) for t in texts]), dtype=np.float64)

    predict = predict_batch_udf(load, return_type=DoubleType(), batch_size=batch_size)
    return predict(F.coalesce(question, F.lit("")), F.coalesce(text, F.lit("")))


def generated(prompt: Column, load_model: Callable[[], Generator], batch_size: int = 64) -> Column:
    """The text that the model gives for each prompt."""
    def load() -> Callable[[np.ndarray], np.ndarray]:
        model = load_model()
        return lambda prompts: np.array(model([str(p) for p in prompts]), dtype=object)

    return predict_batch_udf(load, return_type=StringType(), batch_size=batch_size)(prompt)


def likeliest(scores: Column) -> Column:
    """``label``, the first class of highest score, and ``confidence``, its softmax probability."""
    return let(F.array_max(scores), lambda top: F.struct(
        argmax_first(scores).alias("label"),
        (1 / F.aggregate(scores, F.lit(0.0), lambda total, x: total + F.exp(x - top))).alias("confidence")))


def classify(rows: DataFrame, text: str, load_model: Callable[[], Model], batch_size: int = 64) -> DataFrame:
    """Add ``label`` and ``confidence`` to every row; a null text counts as empty."""
    scored = rows.withColumn("_scores", class_scores(F.coalesce(F.col(text), F.lit("")), load_model, batch_size))
    return scored.withColumn("_best", likeliest(F.col("_scores"))).select(*rows.columns, "_best.label", "_best.confidence")

"""Grid training of many small sentence classifiers at once.

A hyper-parameter grid is a table: every (dataset, seed, learning rate,
batch size) group holds its own training, validation and test rows, and
``applyInPandas`` trains one softmax regression per group in parallel tasks.
The caller bounds the rows that a group learns from, so a task's input does not
grow with the tables.  Features are hashed word ids computed by Spark.  The trained
models then score all validation and test rows in a job of their own, and the best
classifier of a dataset can be stored and applied to all sentences.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.vocabulary import simple_words

# The trainer runs in Python workers: ship this module's code with the task
# instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_DIM = 1 << 12
N_CLASSES = 3
MAX_EPOCHS = 30
PATIENCE = 7
DELTA = 0.01
# Learning rates are given on the scale used for fine-tuning language models;
# a linear model on word counts takes steps this many times larger.
STEP_SCALE = 1000.0

RUN_KEYS = ["dataset", "seed", "learning_rate", "batch_size"]
RUN_METRICS = ["val_cross_entropy", "val_accuracy", "val_f1", "test_cross_entropy", "test_accuracy", "test_f1"]
RUN_SCHEMA = ("dataset string, seed int, learning_rate double, batch_size int, "
              + ", ".join(f"{m} double" for m in RUN_METRICS) + ", epochs int, bias array<float>, weights array<float>")
MODEL_SCHEMA = "dataset string, seed int, learning_rate double, batch_size int, epochs int, bias array<float>, weights array<float>"


def hashed_words(text: Column, dim: int = HASH_DIM) -> Column:
    """Hashed ids of the lower-cased, punctuation-free words of a sentence."""
    return F.transform(simple_words(text), lambda w: F.pmod(F.xxhash64(w), F.lit(dim)).cast("int"))


def _logits(w: np.ndarray, b: np.ndarray, idx: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    out = np.tile(b, (n, 1))
    if idx.size:
        rows = np.repeat(np.arange(n), np.diff(np.append(starts, idx.size)))
        np.add.at(out, rows, w[idx])
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _pack(feats: list) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(f) for f in feats], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(feats) else np.zeros(0, dtype=np.int64)
    idx = np.concatenate([np.asarray(f, dtype=np.int64) for f in feats]) if lengths.sum() else np.zeros(0, np.int64)
    return idx, starts


def _progress(y: np.ndarray, p: np.ndarray) -> list[float]:
    """Negative cross-entropy, accuracy and weighted F1; higher is better in each."""
    pred = p.argmax(axis=1)
    right, gold, found = (np.bincount(x, minlength=N_CLASSES) for x in (y[pred == y], y, pred))
    f1 = 2 * right / np.maximum(gold + found, 1)
    return [float(np.log(np.clip(p[np.arange(len(y)), y], 1e-15, None)).mean()), float(right.sum() / len(y)), float(f1 @ gold / len(y))]


def train_group(pdf: pd.DataFrame, max_epochs: int) -> pd.DataFrame:
    """Train one softmax regression on a group's 'train' rows; its 'validation' rows tell when to stop.

    Mini-batch Adam with the group's learning rate and batch size, batches
    reshuffled each epoch from the group's seed.  Training stops when the
    stance rule's counter (reset when validation loss falls, or accuracy or
    F1 rises, by at least 0.01 over its best) reaches the patience; the last
    weights, not the best ones, are returned.
    """
    first = pdf.iloc[0]
    step_size, bs, seed = float(first["learning_rate"]) * STEP_SCALE, int(first["batch_size"]), int(first["seed"])
    pdf = pdf.sort_values("sent_id", kind="stable")  # the run doesn't depend on how rows arrived
    train, held = pdf[pdf["side"] == "train"], pdf[pdf["side"] == "validation"]
    labels, held_labels = (x["label"].to_numpy(dtype=np.int64) for x in (train, held))
    words, starts = _pack(list(train["feats"]))
    used, words = np.unique(words, return_inverse=True)  # other words keep no weight
    lengths = np.diff(np.append(starts, len(words)))
    held_words, held_starts = _pack(list(held["feats"]))
    share = np.bincount(labels, minlength=N_CLASSES).astype(float) + 1e-3
    b, w = np.log(share / share.sum()), np.zeros((len(used), N_CLASSES))
    moments = [(np.zeros_like(x), np.zeros_like(x), x) for x in (w, b)]
    weights = np.zeros((HASH_DIM, N_CLASSES))
    best = np.full(3, -np.inf)
    step = counter = epochs = 0
    rng = np.random.default_rng(seed)
    while epochs < max_epochs and counter < PATIENCE and len(labels):
        epochs += 1
        order = rng.permutation(len(labels))
        for s in range(0, len(order), bs):
            sel = order[s:s + bs]
            at = np.cumsum(lengths[sel]) - lengths[sel]
            idx = words[np.repeat(starts[sel] - at, lengths[sel]) + np.arange(lengths[sel].sum())]
            delta = _softmax(_logits(w, b, idx, at, len(sel)))
            delta[np.arange(len(sel)), labels[sel]] -= 1.0
            delta /= len(sel)
            gw = np.zeros_like(w)
            np.add.at(gw, idx, np.repeat(delta, lengths[sel], axis=0))
            step += 1
            for g, (m, v, values) in zip((gw, delta.sum(axis=0)), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                values -= step_size * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        weights[used] = w
        if len(held_labels):
            now = np.array(_progress(held_labels, _softmax(_logits(weights, b, held_words, held_starts, len(held_labels)))))
            better = now >= best + DELTA
            best = np.where(better, now, best)
            counter = 0 if better.any() else counter + 1
    return pd.DataFrame([[first["dataset"], seed, first["learning_rate"], bs, epochs, b.astype(np.float32), weights.ravel().astype(np.float32)]],
                        columns=[*RUN_KEYS, "epochs", "bias", "weights"])


def trainer(max_epochs: int = MAX_EPOCHS) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """``train_group`` with its limit of epochs, as a function of the group alone."""
    return lambda pdf: train_group(pdf, max_epochs)


def score_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Validation and test metrics of every run over all rows of one dataset.

    ``rows``: seed, side, label, feats.  ``runs``: the trained grid of that dataset, a
    few dozen models, which every task receives.  Tasks count outcomes and add up losses;
    only these sums are shuffled.  Metrics of an empty side are null.
    """
    models: dict[int, list] = {}
    for r in runs.select(*RUN_KEYS, "bias", "weights").collect():
        models.setdefault(r["seed"], []).append((r["learning_rate"], r["batch_size"], np.array(r["bias"], dtype=float),
                                                 np.array(r["weights"], dtype=float).reshape(-1, N_CLASSES)))
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (seed, side), part in batch.groupby(["seed", "side"], sort=False):
                words, gold = _pack(list(part["feats"])), part["label"].to_numpy(dtype=np.int64)
                for rate, size, b, w in shared.value.get(seed, []):
                    p = _softmax(_logits(w, b, *words, len(part)))
                    outcome = gold * N_CLASSES + p.argmax(axis=1)
                    loss = -np.log(np.clip(p[np.arange(len(gold)), gold], 1e-15, None))
                    kinds = np.unique(outcome)
                    yield pd.DataFrame({
                        "seed": seed, "learning_rate": rate, "batch_size": size, "side": side, "gold": kinds // N_CLASSES,
                        "pred": kinds % N_CLASSES, "n": np.bincount(outcome)[kinds], "loss": np.bincount(outcome, loss)[kinds]})

    keys = RUN_KEYS[1:]
    counts = rows.filter("side <> 'train'").select("seed", "side", "label", "feats").mapInPandas(
        count, "seed int, learning_rate double, batch_size int, side string, gold int, pred int, n long, loss double")
    right = F.when(F.col("gold") == F.col("pred"), F.col("n")).otherwise(0)
    ends = F.explode(F.array(*[F.struct(F.col(c).alias("label"), *[(F.col("n") if c == x else F.lit(0)).cast("long").alias(f"n_{x}") for x in ("gold", "pred")],
                                        (right if c == "gold" else F.lit(0)).cast("long").alias("right"),
                                        (F.col("loss") if c == "gold" else F.lit(0.0)).alias("loss")) for c in ("gold", "pred")])).alias("e")
    sums = counts.select(*keys, "side", ends).groupBy(*keys, "side", "e.label").agg(*[F.sum(f"e.{c}").alias(c) for c in ("n_gold", "n_pred", "right", "loss")])
    f1 = 2 * F.col("right") / (F.col("n_gold") + F.col("n_pred"))
    n = F.sum("n_gold")
    scores = sums.groupBy(*keys, "side").agg(
        (F.sum("loss") / n).alias("cross_entropy"), (F.sum("right") / n).alias("accuracy"), (F.sum(f1 * F.col("n_gold")) / n).alias("f1"))
    metrics = [F.max(F.when(F.col("side") == side, F.col(m))).alias(f"{short}_{m}")
               for side, short in (("validation", "val"), ("test", "test")) for m in ("cross_entropy", "accuracy", "f1")]
    return runs.join(scores.groupBy(*keys).agg(*metrics), keys, "left").select(*RUN_KEYS, *RUN_METRICS, "epochs", "bias", "weights")


def apply_classifiers(rows: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Label and softmax confidence of every row from the classifier of its dataset.

    ``rows``: sent_id, dataset, text.  ``classifiers``: dataset, bias, weights,
    one row per dataset, which every task receives whole; rows of a dataset
    without a classifier get nulls.
    """
    models = {r["dataset"]: (np.array(r["bias"], dtype=float), np.array(r["weights"], dtype=float).reshape(-1, N_CLASSES))
              for r in classifiers.select("dataset", "bias", "weights").collect()}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("dataset", dropna=False, sort=False):
                out = part[["sent_id", "dataset"]].copy()
                model = models.get(None if pd.isna(name) else name)
                if model is None:
                    yield out.assign(label=pd.array([None] * len(out), dtype="Int32"), confidence=None)
                    continue
                p = _softmax(_logits(model[1], model[0], *_pack(list(part["feats"])), len(part)))
                yield out.assign(label=p.argmax(axis=1).astype(np.int32), confidence=p.max(axis=1))

    feats = rows.select("sent_id", "dataset", hashed_words(F.col("text")).alias("feats"))
    return feats.mapInPandas(score, "sent_id long, dataset string, label int, confidence double")

"""A token tagger that learns from every training sentence in parallel tasks.

The tagger is a multinomial logistic regression over hashed features of a word and
its neighbours.  Sentences are dealt to tasks, each of which takes mini-batch steps
through its own from shared weights; the mean of the tasks' weights, by the tokens
that they met, starts the next round.  A round takes its own share of the sentences,
so the work grows with the tokens and no task holds more than a batch of them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.arrays import let

# The functions below run in Python workers: ship this module's code with the task
# instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS, KINDS = 1 << 12, 9
ROUNDS, TASK_TOKENS, SUMS = 2, 1 << 18, 8
LEAST_MET = 1 << 17
"""Smaller training sets are met several times, until about so many tokens were, but at most ``MOST_PASSES`` times."""
MOST_PASSES = 4
COMMON = 8
STATE = "state binary, seen long"


def token_features(tokens: Column) -> Column:
    """``KINDS`` hashed features for each token, one token after the other.

    They stand for the word, its shape, both neighbours and their shapes, its last and
    first three letters and whether it starts with a capital.
    """
    def look(t: Column) -> Column:
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(t, r"(?U)\d", "0"), r"(?U)[^\W\d_]", "a"), r"(.)\1+", "$1$1")
        first = F.substring(t, 1, 1)
        return F.struct(F.lower(t).alias("low"), shape.alias("shape"), (first != F.lower(first)).alias("capital"))

    def features(words: Column) -> Column:
        def of(w: Column, i: Column) -> Column:
            before, after = F.get(words, i - 1), F.get(words, i + 1)  # null at the ends
            kinds = [w["low"], w["shape"], before["low"], after["low"], before["shape"], after["shape"],
                     F.substring(w["low"], -3, 3), F.substring(w["low"], 1, 3), w["capital"]]
            return F.array(*[F.pmod(F.hash(F.lit(k), v), F.lit(BUCKETS)) for k, v in enumerate(kinds)])

        return F.flatten(F.transform(words, of))

    return let(F.transform(tokens, look), features)


def scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Score of every tag for each token; the last row of ``weights`` holds for all tokens."""
    out = weights[features[:, 0]]
    for k in range(1, KINDS):
        out += weights[features[:, k]]
    out += weights[-1]
    return out


def sums_by_feature(features: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that occur and, for each, the sum of its tokens' errors."""
    found, place, n = np.unique(features, return_inverse=True, return_counts=True)
    place, token = place.ravel(), np.repeat(np.arange(len(features)), KINDS)
    out = np.zeros((len(found), errors.shape[1]), np.float32)
    common = np.flatnonzero(n > COMMON)
    column = np.full(len(found), -1)
    column[common] = np.arange(len(common))
    often = column[place] >= 0
    times = np.bincount(token[often] * len(common) + column[place[often]], minlength=len(features) * len(common))
    out[common] = times.reshape(len(features), -1).astype(np.float32).T @ errors if len(common) else 0
    place, token = place[~often], token[~often]
    order = np.argsort(place, kind="stable")
    place, token = place[order], token[order]
    turn = np.arange(len(place)) - np.searchsorted(place, place)
    for k in range(COMMON):  # each feature at most once at a time
        now = turn == k
        out[place[now]] += errors[token[now]]
    return found, out


def learn(weights: np.ndarray, speed: np.ndarray, features: np.ndarray, tags: np.ndarray, rng: np.random.Generator,
          batch: int = 1024, rate: float = 0.3) -> None:
    """One pass through the tokens in random order; ``speed`` holds each feature's sum of squared slopes."""
    order = rng.permutation(len(tags))
    for at in range(0, len(order), batch):
        some = order[at : at + batch]
        errors = scores(weights, features[some])
        errors -= errors.max(axis=1, keepdims=True)
        np.exp(errors, out=errors)
        errors /= errors.sum(axis=1, keepdims=True)
        errors[np.arange(len(some)), tags[some]] -= 1
        errors /= len(some)
        found, slope = sums_by_feature(features[some], errors)
        found, slope = np.append(found, BUCKETS), np.concatenate([slope, errors.sum(axis=0, keepdims=True)])
        speed[found] += np.einsum("ij,ij->i", slope, slope)
        weights[found] -= rate * slope / np.sqrt(speed[found])[:, None]


def _values(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def fit_tagger(sentences: DataFrame) -> np.ndarray:
    """Weights of every tag for each feature, learnt from all sentences (sent_id, tokens, tags of equal number).

    A last row of weights holds for all tokens.  Tags run from 0 to the largest one that occurs.
    """
    spark = sentences.sparkSession
    size = sentences.agg(F.sum(F.size("tags")).alias("n"), F.max(F.array_max("tags")).alias("last")).first()
    n_tokens, n_tags = size["n"] or 0, (size["last"] or 0) + 1
    passes = min(MOST_PASSES, max(1, LEAST_MET // max(n_tokens, 1)))
    weights, speed = np.zeros((BUCKETS + 1, n_tags), np.float32), np.full(BUCKETS + 1, 1e-6, np.float32)

    def packed(weights: np.ndarray, speed: np.ndarray, seen: int) -> pa.RecordBatch:
        state = np.concatenate([weights.ravel(), speed]).astype(np.float32).tobytes()
        return pa.RecordBatch.from_arrays([pa.array([state], pa.binary()), pa.array([seen], pa.int64())], names=["state", "seen"])

    def mean(rows: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, int]:
        seen = sum(n for _, n in rows)
        state = sum(np.frombuffer(s, np.float32) * np.float32(n / seen) for s, n in rows)
        return state[: -BUCKETS - 1].reshape(BUCKETS + 1, n_tags), state[-BUCKETS - 1 :], seen

    for step in range(ROUNDS):
        start = spark.sparkContext.broadcast((weights, speed))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, rng = None, 0, np.random.default_rng(step)
            for batch in batches:
                own = own or tuple(x.copy() for x in start.value)
                features, tags = _values(batch.column("features")).reshape(-1, KINDS), _values(batch.column("tags"))
                for _ in range(passes):
                    learn(*own, features, tags, rng)
                seen += len(tags)
            if seen:
                yield packed(*own, seen)

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for state, n in zip(batch.column("state"), batch.column("seen")):
                    rows = [(state.as_buffer(), n.as_py())]
                    total = mean(rows if total is None else [(np.concatenate([total[0].ravel(), total[1]]), total[2]), *rows])
            if total is not None:
                yield packed(*total)

        # dealt out evenly, so that every task meets sentences from all filings
        share = sentences.filter(F.pmod(F.xxhash64("sent_id"), F.lit(ROUNDS)) == step)
        share = share.repartition(max(1, n_tokens // ROUNDS // TASK_TOKENS), "sent_id").select(token_features(F.col("tokens")).alias("features"), "tags")
        found = share.mapInArrow(train, STATE).repartition(SUMS).mapInArrow(merge, STATE).collect()
        if found:  # a few sentences may leave a round empty
            weights, speed, _ = mean([(r["state"], r["seen"]) for r in found])
    return weights


def weight_table(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """The fitted weights as rows of ``feature`` and ``weights``, one weight for each tag."""
    ends = pa.array(np.arange(len(weights) + 1, dtype=np.int32) * weights.shape[1])
    return spark.createDataFrame(pa.table({
        "feature": np.arange(len(weights)), "weights": pa.ListArray.from_arrays(ends, pa.array(weights.ravel()))}))


def tag_sentences(sentences: DataFrame, weights: np.ndarray, block: int = 1 << 12) -> DataFrame:
    """sent_id, task, split, the tags as ``gold`` and the best-scored tags as ``pred``."""
    shared = sentences.sparkSession.sparkContext.broadcast(weights)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _values(batch.column("features")).reshape(-1, KINDS)
            best = [scores(shared.value, features[at : at + block]).argmax(axis=1) for at in range(0, len(features), block)]
            gold = batch.column("gold")
            ends = np.concatenate([[0], np.cumsum(gold.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
            pred = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*best, []]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("sent_id", "task", "split")), gold, pred],
                                             names=["sent_id", "task", "split", "gold", "pred"])

    rows = sentences.select("sent_id", "task", "split", F.col("tags").alias("gold"), token_features(F.col("tokens")).alias("features"))
    return rows.mapInArrow(tag, "sent_id long, task string, split string, gold array<int>, pred array<int>")

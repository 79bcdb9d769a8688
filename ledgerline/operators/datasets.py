"""Labelled dataset preparation: cleaning, label encoding and exact splits.

Shuffles are driven by a seeded hash of each row's key (see
``functions.hashing``), so a split depends only on the seed and the rows,
never on how the input happens to be partitioned.  Cut points are exact
(floor of the fraction times the row count), which ``randomSplit`` cannot
give.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.hashing import global_position, seeded_hash
from ledgerline.functions.text import ASCII_PUNCT

SENTIMENT_LABELS = {"negative": 0, "neutral": 1, "positive": 2}
STANCE_SEEDS = [5768, 78516, 944601]


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` per key (a hash aggregate, skew-safe).

    ``dropDuplicates`` would keep an arbitrary row; taking the minimum of a
    struct led by ``order`` keeps the first one and aggregates map-side, so
    a hot key never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(*keys).agg(best).select(*keys, "_first.*").select(*df.columns)


def encode_labels(label: Column, mapping: Mapping[str, int]) -> Column:
    """Label names to ids; an unknown label fails the job."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.coalesce(
        F.try_element_at(lookup, label),
        F.raise_error(F.concat(F.lit("unknown label: "), F.coalesce(label, F.lit("NULL")))).cast("int"),
    )


def split_exact(
    df: DataFrame,
    key: str,
    seed: int,
    cuts: Sequence[tuple[str, float]],
    last: str,
    by: Sequence[str] = (),
    hash_keys: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``split``: shuffle by seeded hash and cut at floor(fraction * n).

    ``cuts`` lists (name, cumulative fraction); rows past the last cut get
    ``last``.  With ``by``, every group is shuffled and cut on its own.
    """
    h = seeded_hash(F.lit(seed), *hash_keys, key)
    ranked = global_position(df, h, key, by=by, out="_pos", count_col="_n")
    split = None
    for name, frac in cuts:
        cond = F.col("_pos") < F.floor(F.col("_n") * F.lit(frac))
        split = F.when(cond, F.lit(name)) if split is None else split.when(cond, F.lit(name))
    return ranked.withColumn("split", split.otherwise(F.lit(last))).drop("_pos", "_n")


def split_80_10_10(df: DataFrame, key: str, seed: int) -> DataFrame:
    return split_exact(df, key, seed, [("train", 0.8), ("validation", 0.9)], "test")


def split_by_year(df: DataFrame, cutoff: int = 2020, year: str = "year") -> DataFrame:
    """'train' before the cutoff year, 'test' from it; null years are dropped."""
    return df.filter(F.col(year).isNotNull()).withColumn(
        "split", F.when(F.col(year) < cutoff, F.lit("train")).otherwise(F.lit("test"))
    )


def epoch_batches(df: DataFrame, key: str, size: int, seed: int, epochs: Sequence[int], training: bool = True) -> DataFrame:
    """Batch number per (epoch, key) after a per-epoch seeded reshuffle.

    In training mode the last batch is dropped even when full, so only the
    first ceil(n/size) - 1 batches remain.
    """
    per_epoch = df.select(key).withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    h = seeded_hash(F.lit(seed), F.col("epoch"), key)
    ranked = global_position(per_epoch, h, key, by=["epoch"], out="_pos", count_col="_n")
    out = ranked.withColumn("batch", (F.col("_pos") / F.lit(size)).cast("int"))
    if training:
        out = out.filter(F.col("batch") < F.ceil(F.col("_n") / F.lit(size)) - 1)
    return out.select(F.col("epoch").cast("int"), key, "batch")


def recurrent_clean(sentence: Column) -> Column:
    """Sentence normalisation of the recurrent stance baseline, step by step."""
    s = F.replace(sentence, F.lit(","), F.lit(""))
    s = F.replace(s, F.lit("."), F.lit(" "))
    s = F.replace(s, F.lit("—"), F.lit(" "))
    s = F.replace(s, F.lit("â€"), F.lit(""))
    s = F.replace(s, F.lit("  "), F.lit(" "))
    s = F.replace(s, F.lit(";"), F.lit(""))
    s = F.replace(s, F.lit("\n"), F.lit(" "))
    return F.translate(s, ASCII_PUNCT, "")


def python_words(c: Column) -> Column:
    """Pieces split at runs of any white space, empty pieces dropped."""
    return F.filter(F.split(c, r"(?U)[\s\x1c-\x1f]+"), lambda t: t != "")


def fill_template(template: str, marker: str, value: Column) -> Column:
    """The template with every ``marker`` replaced by ``value`` unchanged."""
    return F.replace(F.lit(template), F.lit(marker), value)

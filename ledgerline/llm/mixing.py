"""Mixing sources to target weights along a training curriculum.

Each source gets a target, its share of all words by weight, of which it can
give at most ``max_passes`` times its own size.  A schedule says how a source's
demand is spread over the phases of training.  Its integral is the source's
cumulative demand; inverting it turns a document's place among the words taken
from its source into a position between 0 and 1 of the whole training run.
Range-sorting by position gives the training order.

Everything is a Spark expression.  Running sums are taken per bucket of hashed
rows, shifted by the sums of the buckets before, so that a source holding most
of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import other_columns
from ledgerline.sources.writers import write_and_reload

MAX_SHARED_SOURCES = 100_000
"""A table of source targets up to this many rows is sent to all tasks."""

RISING, FLAT, FALLING = (0.5, 0.75, 1.25, 1.5), (1.0, 1.0, 1.0, 1.0), (1.5, 1.25, 0.75, 0.5)


def word_count(text: Column | str) -> Column:
    """Number of runs of anything but ASCII white space; null has none."""
    text = F.coalesce(text, F.lit(""))
    spaces, word = r"[\x20\x09-\x0D]*+", r"[^\x20\x09-\x0D]++"
    marks = F.regexp_replace(text, f"{spaces}{word}{spaces}", "x")
    return F.when(text.rlike(word), F.length(marks)).otherwise(0).cast("long")


def source_key(source: Column | str) -> Column:
    """A source as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], schedules: Sequence[Sequence[float]], max_passes: float
) -> DataFrame:
    """Per source key its size, target words and schedule; sources take the weights in turn, by code point, null last.

    A source whose weight asks for more than ``max_passes`` times its size stops
    there, and the rest is shared again by weight.  Sorted by size per weight, the
    sources that stop come first, so running sums find the level of the others.
    """
    def dealt(values: Sequence) -> Column:
        return F.element_at(F.array(*values), (F.col("n") % len(values) + 1).cast("int"))

    by_name = Window.orderBy(F.col("key") == "", "key")
    total = sizes.groupBy("key").agg(F.sum("size").alias("source_size")).withColumn("n", F.row_number().over(by_name) - 1)
    total = total.select("key", "source_size", dealt([F.lit(float(w)) for w in weights]).alias("weight"),
                         dealt([F.array(*[F.lit(float(x)) for x in s]) for s in schedules]).alias("schedule"),
                         (F.col("source_size") * float(max_passes)).alias("most"))
    total = total.withColumn("rank", F.row_number().over(Window.orderBy(F.col("most") / F.col("weight"), "key")))
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("rank").rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    total = total.withColumn("level", left / F.sum("weight").over(onward))
    goes_on = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("rank"))
    level = F.coalesce(F.min_by("level", goes_on).over(everyone), F.lit(float("inf")))
    return total.select("key", "source_size", "schedule", F.least("most", level * F.col("weight")).alias("target"))


def training_position(share: Column, schedule: Column) -> Column:
    """The point of training, 0 to 1, at which ``share`` of a source's demand is used up.

    ``schedule`` holds the relative demand in phases of equal length; demand is
    even within a phase.
    """
    total = F.aggregate(schedule, F.lit(0.0), lambda a, x: a + x)
    start = F.struct(F.lit(0.0).alias("left"), F.lit(0.0).alias("at"))

    def step(a: Column, x: Column) -> Column:
        used = F.least(a["left"], x)
        return F.struct((a["left"] - used).alias("left"), (a["at"] + F.when(x > 0, used / x).otherwise(0.0)).alias("at"))

    begin = F.struct((share * total).alias("left"), start["at"].alias("at"))
    return F.aggregate(schedule, begin, step)["at"] / F.size(schedule)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    schedules: Sequence[Sequence[float]] = (FALLING, FLAT, RISING),
    max_passes: int = 3,
    seed: int = 17,
    bucket_rows: int = 1_000,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Decide how often and where in training each document is used.

    Adds ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``positions`` (one for each copy; none where a document is left out).  All
    documents of a source are taken equally often, but for one more pass that
    ends where the target is reached.  Documents go in the order of a hash of id
    and text; those above a hundredth of their source go first or last, so that
    the pass doesn't end inside one.  Reruns agree on any cluster.

    Null and empty texts have size 0 and are left out.  A null source is a
    source of its own.  Repeated rows are documents of their own.  ``carry``
    names the columns to return beside the new ones, which replace namesakes.
    """
    spark = docs.sparkSession
    new = ["size", "source_size", "target", "copies", "positions"]
    kept = [c for c in (carry or docs.columns) if c in other_columns(docs, new)]
    hashed = [source_key("source").alias("_key"), word_count("text").alias("_size"),
              F.xxhash64("doc_id", "text", F.lit(seed)).alias("_hash")]
    narrow = write_and_reload(docs.select(*[c for c in kept if c != "text"], *hashed), "document_sizes")
    sizes = narrow.select(F.col("_key").alias("key"), F.col("_size").alias("size"))
    targets = write_and_reload(source_targets(sizes, weights, schedules, max_passes), "source_targets")
    few = targets.count() <= MAX_SHARED_SOURCES
    buckets = narrow.count() // bucket_rows + 1

    share = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))
    full = F.floor(share)
    long_first = F.when(share - full >= 0.5, -1).otherwise(buckets)
    bucket = F.when(F.col("_size") * 100 > F.col("source_size"), long_first).otherwise(F.pmod("_hash", F.lit(buckets)))

    def with_bucket(rows: DataFrame) -> DataFrame:
        told = targets.withColumnRenamed("key", "_key")
        joined = rows.join(F.broadcast(told) if few else told, "_key")
        return joined.withColumn("_bucket", bucket.cast("long"))

    below = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = with_bucket(narrow).groupBy("_key", "_bucket").agg(F.sum("_size").alias("_sum"))
    sums = sums.select("_key", "_bucket", F.coalesce(F.sum("_sum").over(below), F.lit(0)).alias("_below"))

    rows = with_bucket(docs.select(*kept, *hashed) if "text" in kept else narrow)
    inside = Window.partitionBy("_key", "_bucket").orderBy("_hash").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("_size").over(inside), F.lit(0))).join(sums, ["_key", "_bucket"])
    middle = F.col("_below") + F.col("_before") + F.col("_size") / 2
    extra = (middle <= (share - full) * F.col("source_size")).cast("int")
    copies = F.when(F.col("_size") > 0, full.cast("int") + extra).otherwise(0)
    rows = rows.withColumn("copies", copies).withColumn("_middle", middle)

    def position(i: Column) -> Column:
        used = (i * F.col("source_size") + F.col("_middle")) / F.col("target")
        return training_position(F.least(used, F.lit(1.0)), F.col("schedule"))

    passes = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    return rows.select(*kept, F.col("_size").alias("size"), "source_size", "target", "copies",
                       F.transform(passes, position).alias("positions"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each use of a document, with its ``position``, stored and sorted in the order of training."""
    used = mixed.withColumn("position", F.explode("positions")).drop("positions")
    return used.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")

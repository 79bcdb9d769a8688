"""Jobs that clean labelled sentence sources and cut reproducible splits.

Outputs that later jobs train on are written partitioned by split (and
dataset/seed where there are several), then read back, so every consumer
sees exactly the stored rows and readers prune by folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import datasets as D
from ledgerline.sources.tables import load
from ledgerline.sources.writers import write_and_reload

DEFAULT_SEED = 42


def clean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment rows without nulls, first row per exact text, labels encoded."""
    raw = load(spark, tables_dir, "sentiment_rows").select("row_no", "sentences", "labels")
    rows = raw.na.drop(subset=["sentences", "labels"])
    first = D.first_per_key(rows, ["sentences"], "row_no")
    return first.select(
        "row_no", F.col("sentences").alias("text"), D.encode_labels(F.col("labels"), D.SENTIMENT_LABELS).alias("label")
    )


def clean_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines with a price label, first row per (text, label), 'none' dropped."""
    raw = load(spark, tables_dir, "headline_rows").select(
        "row_no", F.col("news").alias("text"), F.col("price_sentiment").alias("label_name")
    )
    rows = raw.na.drop(subset=["text", "label_name"])
    first = D.first_per_key(rows, ["text", "label_name"], "row_no").filter(F.col("label_name") != "none")
    return first.select("row_no", "text", D.encode_labels(F.col("label_name"), D.SENTIMENT_LABELS).alias("label"))


def sentiment_splits(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return D.split_80_10_10(clean_sentiment(spark, tables_dir), "row_no", seed)


def headline_splits(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return D.split_80_10_10(clean_headlines(spark, tables_dir), "row_no", seed)


def sentiment_dataset_splits(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                             path: str | None = None) -> DataFrame:
    """Exact 80/10/10 splits of the cleaned sentiment sentences, written by split."""
    return write_and_reload(sentiment_splits(spark, tables_dir, seed), "sentiment_splits", by=["split"], path=path)


def headline_dataset_splits(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                            path: str | None = None) -> DataFrame:
    """Exact 80/10/10 splits of the labelled headlines, written by split."""
    return write_and_reload(headline_splits(spark, tables_dir, seed), "headline_splits", by=["split"], path=path)


def stance_splits(spark: SparkSession, tables_dir: str, seeds: Sequence[int] = D.STANCE_SEEDS) -> DataFrame:
    """Per dataset and seed: floor(0.2n) validation rows, the rest training."""
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull())
    rows = rows.select("dataset", "sent_id", "label").withColumn(
        "seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds]))
    )
    out = D.split_exact(rows, "sent_id", 0, [("validation", 0.2)], "train", by=["dataset", "seed"],
                        hash_keys=[F.col("seed"), F.col("dataset")])
    return out.select("dataset", "seed", "sent_id", "label", "split")


def stance_dataset_splits(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Training and validation sides per stance dataset and seed, written by dataset/seed/split."""
    return write_and_reload(stance_splits(spark, tables_dir), "stance_splits", by=["dataset", "seed", "split"], path=path)


def stance_year_split(spark: SparkSession, tables_dir: str, cutoff: int = 2020, path: str | None = None) -> DataFrame:
    """Look-ahead-free split by year, written partitioned by split and dataset."""
    rows = load(spark, tables_dir, "stance_rows")
    out = D.split_by_year(rows, cutoff).select("sent_id", "dataset", "sentence", "year", "label", "split")
    return write_and_reload(out, "stance_year_split", by=["split", "dataset"], path=path)


def look_ahead_leakage_check(spark: SparkSession, tables_dir: str, cutoff: int = 2020) -> DataFrame:
    """Sentences present on both sides of the year cutoff within a dataset."""
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull() & F.col("year").isNotNull())
    before = F.col("year") < cutoff
    g = rows.groupBy("dataset", "sentence").agg(
        F.count(F.when(before, 1)).alias("n_train"),
        F.count(F.when(~before, 1)).alias("n_test"),
        F.max(F.when(before, F.col("year"))).alias("last_train_year"),
        F.min(F.when(~before, F.col("year"))).alias("first_test_year"),
    )
    return g.filter((F.col("n_train") > 0) & (F.col("n_test") > 0))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that a raw source gives at least two distinct labels."""
    s = load(spark, tables_dir, "sentiment_rows").select(
        F.lit("sentiment").alias("source"), F.col("sentences").alias("text"), F.col("labels").alias("label")
    )
    h = load(spark, tables_dir, "headline_rows").select(
        F.lit("headline").alias("source"), F.col("news").alias("text"), F.col("price_sentiment").alias("label")
    )
    rows = s.unionByName(h).na.drop(subset=["text", "label"])
    # distinct labels per text are few, so the set per group stays small
    g = rows.groupBy("source", "text").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("label")).alias("labels")
    )
    return g.filter(F.size("labels") >= 2)


def epoch_batches(spark: SparkSession, tables_dir: str, size: int = 32, seed: int = DEFAULT_SEED,
                  epochs: Sequence[int] = (0, 1, 2), training: bool = True) -> DataFrame:
    """Batch numbers of the tagging training split for each epoch's reshuffle."""
    train = load(spark, tables_dir, "tagged_sentences").filter(F.col("split") == "train").select("sent_id")
    return D.epoch_batches(train, "sent_id", size, seed, epochs, training)


DEFAULT_TEMPLATE = (
    "Classify the following sentence from a central bank statement as HAWKISH, DOVISH or NEUTRAL.\n"
    "Sentence: {sentence}\nAnswer:"
)


def labeller_prompt_requests(spark: SparkSession, tables_dir: str, template: str = DEFAULT_TEMPLATE,
                             seeds: Sequence[int] = D.STANCE_SEEDS, path: str | None = None) -> DataFrame:
    """One request per stance sentence and seed, written per dataset and seed."""
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull())
    out = rows.select(
        "dataset",
        F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed"),
        "sent_id",
        F.col("label").alias("true_label"),
        D.fill_template(template, "{sentence}", F.col("sentence")).alias("prompt"),
    )
    return write_and_reload(out, "labeller_requests", by=["dataset", "seed"], path=path)


def stance_text_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stance sentences normalised as the recurrent baseline does, with word counts."""
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull())
    clean = D.recurrent_clean(F.col("sentence"))
    out = rows.select("sent_id", clean.alias("clean_text"))
    return out.withColumn("n_words", F.size(D.python_words(F.col("clean_text"))).cast("int"))


def _cut_sizes(n: Column, cuts: Sequence[tuple[str, float]], last: str) -> Column:
    """(split, rows) pairs of an exact cut of n rows at cumulative fractions."""
    pairs, prev = [], F.lit(0).cast("long")
    for name, frac in cuts:
        upto = F.floor(n * F.lit(frac)).cast("long")
        pairs.append(F.struct(F.lit(name).alias("split"), (upto - prev).alias("n_rows")))
        prev = upto
    pairs.append(F.struct(F.lit(last).alias("split"), (n - prev).alias("n_rows")))
    return F.explode(F.array(*pairs))


def split_size_report(spark: SparkSession, tables_dir: str, seeds: Sequence[int] = D.STANCE_SEEDS) -> DataFrame:
    """Rows per split of every labelled dataset after cleaning.

    Split sizes follow from the kept-row counts and the cut fractions alone,
    so only the cleaned rows are counted; no shuffle order is computed.
    """
    cuts = [("train", 0.8), ("validation", 0.9)]
    parts = []
    for source, df in (("sentiment", clean_sentiment(spark, tables_dir)), ("headline", clean_headlines(spark, tables_dir))):
        n = df.agg(F.count(F.lit(1)).alias("n"))
        parts.append(n.select(
            F.lit(source).alias("source"), F.lit(None).cast("string").alias("dataset"),
            F.lit(None).cast("int").alias("seed"), _cut_sizes(F.col("n"), cuts, "test").alias("c"),
        ))
    st = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull())
    st = st.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds]))
    )
    parts.append(st.select(
        F.lit("stance").alias("source"), "dataset", "seed",
        _cut_sizes(F.col("n"), [("validation", 0.2)], "train").alias("c"),
    ))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "dataset", "seed", F.col("c.split").alias("split"), F.col("c.n_rows").alias("n_rows"))

"""Train, select and apply Spark ML baselines for the sentence, tagging and evidence tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.hashing import global_position, unit_hash
from ledgerline.operators import grid as G
from ledgerline.operators import metrics as M
from ledgerline.operators import models as ML
from ledgerline.operators import tagger as TG
from ledgerline.operators.datasets import STANCE_SEEDS, split_exact
from ledgerline.operators.reports import candidate_lists, candidates, distinct_reports, gold_keys
from ledgerline.operators.retrieval import rank_scores, recall_at, tfidf_by_report
from ledgerline.operators.runs import best_row
from ledgerline.operators.stance import DOVISH, HAWKISH
from ledgerline.plans import datasets as DS
from ledgerline.plans.retrieval import training_pairs
from ledgerline.plans.tagging import span_scores
from ledgerline.session import work_dir
from ledgerline.sources.tables import load
from ledgerline.sources.writers import write_and_reload, write_dataset

BATCH_SIZES = [32, 16, 8, 4]
LEARNING_RATES = [1e-4, 1e-5, 1e-6, 1e-7]


# --------------------------------------------------------------------------- stance grid


def _per_seed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("seed", F.explode(F.array(*[F.lit(s) for s in STANCE_SEEDS])))


def _sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull())
    return rows.select(F.coalesce("dataset", F.lit("")).alias("dataset"), "sent_id", F.col("sentence").alias("text"), "label", "year")


def stance_sides(rows: DataFrame) -> DataFrame:
    """Every (dataset, seed) with a fifth of its rows as 'test' and a fifth of the others as 'validation'."""
    rows = _per_seed(rows.select("dataset", "sent_id", "text", "label"))
    cut = split_exact(rows, "sent_id", 0, [("test", 0.2)], "train", by=["dataset", "seed"],
                      hash_keys=[F.col("seed"), F.col("dataset"), F.lit("test")]).withColumnRenamed("split", "side")
    fit = split_exact(cut.filter("side = 'train'").drop("side"), "sent_id", 0, [("validation", 0.2)], "train",
                      by=["dataset", "seed"], hash_keys=[F.col("seed"), F.col("dataset")])
    return cut.filter("side = 'test'").unionByName(fit.withColumnRenamed("split", "side"))


def _learnt_from(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` training and as many validation rows of every (dataset, seed), chosen by a hash of their id."""
    group = ["dataset", "seed", "side"]
    sizes = rows.filter("side <> 'test'").groupBy(*group).agg(F.count("*").alias("_n"))
    return rows.join(sizes, group).filter(unit_hash(F.lit("fit"), "sent_id") * F.col("_n") < most).drop("_n")


def train_grid(sides: DataFrame, settings: Sequence[tuple[float, int]], table: str,
               max_epochs: int = G.MAX_EPOCHS, max_rows: int = 20000) -> DataFrame:
    """Train every grid point and append each dataset's finished runs to the results table at ``table``.

    ``sides``: dataset, seed, side ('train' / 'validation' / 'test'), sent_id,
    text, label.  Runs that the table already holds are not trained again, so a
    stopped search goes on where it ended.  Each run learns from about ``max_rows`` rows and
    stops by as many validation rows; metrics cover all rows of both sides.
    """
    spark = sides.sparkSession
    rows = sides.filter("label is not null").select("dataset", "seed", "side", "sent_id", F.col("label").cast("int").alias("label"),
                        G.hashed_words(F.col("text")).alias("feats"))
    rows = write_and_reload(rows, "grid_rows", by=["dataset"])
    spark.createDataFrame([], G.RUN_SCHEMA).write.mode("append").parquet(table)
    grid = F.array(*[F.struct(F.lit(float(lr)).alias("learning_rate"), F.lit(int(bs)).alias("batch_size"))
                     for lr, bs in settings])
    done = spark.read.schema(G.RUN_SCHEMA).parquet(table).select(*G.RUN_KEYS).distinct()
    open_runs = rows.select("dataset", "seed").distinct().withColumn("_s", F.explode(grid)).select("dataset", "seed", "_s.*")
    open_runs = write_and_reload(open_runs.join(done, G.RUN_KEYS, "left_anti"), "grid_open_runs")
    for name in [r[0] for r in open_runs.select("dataset").distinct().orderBy("dataset").collect()]:
        own = rows.filter(F.col("dataset") == name)
        runs = open_runs.filter(F.col("dataset") == name).join(_learnt_from(own, max_rows), ["dataset", "seed"])
        # a given number of partitions stays; otherwise these few rows would all go to one task, and train there in turn
        runs = runs.repartition(2 * len(settings) * len(STANCE_SEEDS), *G.RUN_KEYS)
        trained = write_and_reload(runs.groupBy(*G.RUN_KEYS).applyInPandas(G.trainer(max_epochs), G.MODEL_SCHEMA), "trained_runs")
        G.score_runs(own, trained).write.mode("append").parquet(table)
    return spark.read.schema(G.RUN_SCHEMA).parquet(table)


def best_classifiers(runs: DataFrame) -> DataFrame:
    """Per dataset the run with the best validation F1; ties go to the lower loss, then to the first setting."""
    order = [F.col("val_f1").desc_nulls_last(), F.col("val_cross_entropy").asc_nulls_last(), *G.RUN_KEYS[1:]]
    keys = best_row(runs.select(*G.RUN_KEYS, "val_f1", "val_cross_entropy"), ["dataset"], order).select(*G.RUN_KEYS)
    return runs.join(keys, G.RUN_KEYS).select(*G.RUN_KEYS, "bias", "weights")


GRID_SETTINGS = [(lr, bs) for bs in BATCH_SIZES for lr in LEARNING_RATES]


def stance_grid_search(spark: SparkSession, tables_dir: str, results_path: str | None = None,
                       classifier_path: str | None = None, max_rows: int = 20000) -> DataFrame:
    """Validation and test results of one classifier per dataset, seed, batch size and learning rate.

    Finished runs are appended to the table at ``results_path``; the best
    classifier of each dataset is stored at ``classifier_path``, a new folder.
    A classifier learns from about ``max_rows`` sentences; validation and test take all of theirs.
    """
    sides = stance_sides(_sentences(spark, tables_dir))
    runs = train_grid(sides, GRID_SETTINGS, results_path or work_dir(spark, "stance_grid_results"), max_rows=max_rows)
    write_dataset(best_classifiers(runs), "stance_classifiers", path=classifier_path)
    return runs.select(*G.RUN_KEYS, *G.RUN_METRICS)


def look_ahead_stance_eval(spark: SparkSession, tables_dir: str, dataset: str = "lab-manual-split-combine",
                           cutoff: int = 2020, results_path: str | None = None, max_rows: int = 20000) -> DataFrame:
    """Train before the cutoff year, test from it, over the same seed and setting grid."""
    rows = _sentences(spark, tables_dir).filter(F.col("year").isNotNull() & (F.col("dataset") == dataset))
    fit = split_exact(_per_seed(rows.filter(F.col("year") < cutoff)), "sent_id", 0, [("validation", 0.2)], "train",
                      by=["seed"], hash_keys=[F.col("seed"), F.lit("look-ahead")]).withColumnRenamed("split", "side")
    test = _per_seed(rows.filter(F.col("year") >= cutoff)).withColumn("side", F.lit("test"))
    runs = train_grid(fit.unionByName(test), GRID_SETTINGS, results_path or work_dir(spark, "look_ahead_results"), max_rows=max_rows)
    return runs.select("seed", "learning_rate", "batch_size", "test_accuracy", "test_f1")


def stance_batch_inference(spark: SparkSession, tables_dir: str, classifier_path: str | None = None) -> DataFrame:
    """Label and softmax confidence of every stance sentence from the classifier saved for its dataset.

    ``classifier_path`` is the folder that ``stance_grid_search`` wrote;
    without it the search runs first.
    """
    if classifier_path is None:
        classifier_path = work_dir(spark, "stance_classifiers")
        stance_grid_search(spark, tables_dir, classifier_path=classifier_path)
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull())
    rows = rows.select("sent_id", F.coalesce("dataset", F.lit("")).alias("dataset"), F.col("sentence").alias("text"))
    return G.apply_classifiers(rows, spark.read.parquet(classifier_path))


def stance_index_by_year(spark: SparkSession, tables_dir: str, classifier_path: str | None = None) -> DataFrame:
    """Hawkish minus dovish share of sentences per dataset and year, by gold and by predicted labels."""
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull() & F.col("year").isNotNull())
    found = stance_batch_inference(spark, tables_dir, classifier_path).groupBy("sent_id").agg(F.min("label").alias("found"))

    def index(label: str) -> Column:
        lean = F.when(F.col(label) == HAWKISH, 1).when(F.col(label) == DOVISH, -1).otherwise(0)
        return F.sum(lean) / F.count(F.lit(1))

    return rows.join(found, "sent_id", "left").groupBy("dataset", "year").agg(
        F.count(F.lit(1)).alias("n_sentences"), index("label").alias("gold_index"), index("found").alias("predicted_index"))


# --------------------------------------------------------------------------- sentiment tasks

SELECTION_REGS = [0.01, 0.1]


def batch_positions(df: DataFrame, order: str, size: int, bucket_width: int = 1 << 16) -> DataFrame:
    """Batch number per split from each row's position in ``order``.

    Positions are exact but computed per range bucket of ``order`` plus the
    counts of lower buckets, so no single task sorts a whole split.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    ranked = global_position(df, F.col(order).cast("long"), order, by=["split"], out="_pos", bucket=bucket)
    return ranked.withColumn("batch", (F.col("_pos") / F.lit(size)).cast("int")).drop("_pos")


def _classifier_eval(splits: DataFrame, name: str, batch: int) -> DataFrame:
    splits = splits.withColumn("label", F.col("label").cast("double")).cache()
    train = splits.filter(F.col("split") == "train")
    val = splits.filter(F.col("split") == "validation")
    best, best_f1 = None, -1.0
    for reg in SELECTION_REGS:
        model = ML.fit_text_classifier(train, reg)
        f1 = M.summary_scores(ML.predictions(model.transform(val)), "label", "pred").collect()[0]["macro_f1"]
        if f1 > best_f1:
            best, best_f1 = model, f1
    best.write().save(work_dir(splits.sparkSession, f"{name}_classifier"))
    scored = ML.predictions(best.transform(splits.filter(F.col("split") != "train")))
    scored = scored.withColumn("label", F.col("label").cast("int"))
    write_dataset(scored.filter(F.col("split") == "test").select("row_no", "text", "label", "pred", "confidence"),
                  f"{name}_test_predictions")
    batched = batch_positions(scored.select("split", "row_no", "label", "pred"), "row_no", batch)
    per_batch = M.batch_averaged(batched, "label", "pred", "batch", ["split"])
    overall = M.summary_scores(batched, "label", "pred", ["split"]).select(
        "split", "accuracy", F.col("macro_f1"))
    return per_batch.join(overall, "split").select("split", "batch_accuracy", "batch_macro_f1", "accuracy", "macro_f1")


def sentiment_classifier_eval(spark: SparkSession, tables_dir: str, batch: int = 32) -> DataFrame:
    """Batch-averaged and overall scores of a sentence sentiment classifier on validation and test."""
    return _classifier_eval(DS.sentiment_dataset_splits(spark, tables_dir), "sentiment", batch)


def headline_classifier_eval(spark: SparkSession, tables_dir: str, batch: int = 32) -> DataFrame:
    """Batch-averaged and overall scores of a headline price-sentiment classifier."""
    return _classifier_eval(DS.headline_dataset_splits(spark, tables_dir), "headline", batch)


# --------------------------------------------------------------------------- evidence scorer

PAIR_FEATURES = ["tfidf", "overlap", "is_table", "log_len", "q_share"]


def _pair_features(df: DataFrame, tfidf: DataFrame) -> DataFrame:
    qw = F.array_distinct(F.split(F.lower(F.col("question")), " "))
    cw = F.array_distinct(F.split(F.lower(F.col("text")), " "))
    j = df.join(tfidf, ["id", "cand_key"], "left")
    return j.select(
        "*",
        F.coalesce(F.col("score"), F.lit(0.0)).alias("tfidf"),
        F.size(F.array_intersect(qw, cw)).cast("double").alias("overlap"),
        F.col("cand_key").startswith("table").cast("double").alias("is_table"),
        F.log1p(F.size(cw)).alias("log_len"),
        (F.size(F.array_intersect(qw, cw)) / F.greatest(F.size(qw), F.lit(1))).alias("q_share"),
    ).drop("score")


SCORER_SETTINGS = [(0.01, 0.0), (0.001, 0.0), (0.1, 0.0), (0.01, 1.0)]


def evidence_scorer_training(spark: SparkSession, tables_dir: str, seed: int = 42,
                             settings: Sequence[tuple[float, float]] = SCORER_SETTINGS, path: str | None = None) -> DataFrame:
    """Train relevance scorers on 80% of reports, save the one with the best recall at 3 on the rest, and report its recall.

    The selected scorer is stored at ``path``, a new folder.
    """
    reps = distinct_reports(load(spark, tables_dir, "reports")).filter(F.col("qa").isNotNull())
    ids = split_exact(reps.select("id"), "id", seed, [("train", 0.8)], "heldout")
    reps = reps.join(ids, "id").cache()
    train_reps = reps.filter(F.col("split") == "train").drop("split")
    held = reps.filter(F.col("split") == "heldout").drop("split")
    tfidf = tfidf_by_report(candidate_lists(reps)).cache()
    pairs = _pair_features(training_pairs(spark, tables_dir, reports=train_reps), tfidf).withColumn(
        "label", F.col("label").cast("double"))
    held_cands, gold = _pair_features(candidates(held), tfidf), gold_keys(held)
    model, _ = ML.select_pair_scorer(pairs, held_cands, PAIR_FEATURES, ML.RecallEvaluator(gold), settings)
    model.write().save(path or work_dir(spark, "evidence_scorer"))
    scores = write_and_reload(ML.relevance(model.transform(held_cands)), "evidence_scorer_scores")
    return recall_at(rank_scores(scores), gold)


# --------------------------------------------------------------------------- token tagger


def tagger_train_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task, fit a token tagger on 'train' and report span scores on validation and test.

    Each tagger is stored as a table of its features' weights, the tags of all scored sentences as another.
    """
    rows = load(spark, tables_dir, "tagged_sentences").filter(F.size("tags") == F.size("tokens"))
    tagged = []
    for task in [r["task"] for r in rows.select("task").distinct().orderBy("task").collect()]:
        part = rows.filter(F.col("task").eqNullSafe(task))
        weights = TG.fit_tagger(part.filter(F.col("split") == "train"))
        write_dataset(TG.weight_table(spark, weights), f"tagger_{task}")
        tagged.append(TG.tag_sentences(part.filter(F.col("split") != "train"), weights))
    found = write_and_reload(reduce(DataFrame.unionByName, tagged), "tagger_predictions", by=["split"])
    scores = span_scores(found, ["task", "split"]).filter(F.col("label") == "micro avg")
    return scores.select("task", "split", "precision", "recall", "f1", "accuracy")

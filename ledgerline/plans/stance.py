"""Stance jobs: the lexicon baseline and scoring of outside labeller replies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import metrics as M
from ledgerline.operators.corpus import clean_text
from ledgerline.operators.scoring import Model, classify
from ledgerline.operators.stance import DEFAULT_LEXICON, DOVISH, HAWKISH, Lexicon, decode_reply, lexicon_label
from ledgerline.sources.tables import load
from ledgerline.sources.writers import write_and_reload


def lexicon_predictions(spark: SparkSession, tables_dir: str, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull())
    return rows.select("sent_id", "dataset", "sentence", "label", lexicon_label(F.col("sentence"), lexicon).alias("pred"))


def lexicon_stance_baseline(spark: SparkSession, tables_dir: str, lexicon: Lexicon = DEFAULT_LEXICON,
                            path: str | None = None) -> DataFrame:
    """Lexicon labels per sentence (written per dataset) and accuracy / weighted F1 per dataset."""
    scored = write_and_reload(lexicon_predictions(spark, tables_dir, lexicon), "lexicon_predictions",
                              by=["dataset"], path=path)
    s = M.summary_scores(scored, "label", "pred", ["dataset"])
    return s.select("dataset", F.col("n").cast("long").alias("n"), "accuracy", "weighted_f1")


def decoded_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load(spark, tables_dir, "labeller_replies")
    return rows.select("reply_id", "dataset", "seed", "true_label", decode_reply(F.col("text_output")).alias("pred"))


def labeller_reply_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of decoded replies per dataset: mean and population deviation over seeds."""
    per_seed = M.summary_scores(decoded_replies(spark, tables_dir), "true_label", "pred", ["dataset", "seed"])
    return per_seed.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_seeds"),
        F.avg("accuracy").alias("accuracy_mean"), F.stddev_pop("accuracy").alias("accuracy_std"),
        F.avg("weighted_f1").alias("f1_mean"), F.stddev_pop("weighted_f1").alias("f1_std"),
    )


def reply_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of decoded replies per dataset and seed."""
    return M.classification_report(decoded_replies(spark, tables_dir), "true_label", "pred", ["dataset", "seed"])


def reply_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies per dataset, seed, gold label and decoded label."""
    rows = decoded_replies(spark, tables_dir).withColumnRenamed("pred", "decoded_label")
    return rows.groupBy("dataset", "seed", "true_label", "decoded_label").agg(F.count(F.lit(1)).alias("n_replies"))


def model_stance_labels(spark: SparkSession, tables_dir: str, load_model: Callable[[], Model], batch_size: int = 64) -> DataFrame:
    """Label and confidence of every stance sentence from a caller's classifier."""
    rows = load(spark, tables_dir, "stance_rows").filter(F.col("sentence").isNotNull()).select("sent_id", "dataset", "sentence")
    return classify(rows, "sentence", load_model, batch_size).select("sent_id", "dataset", "label", "confidence")


SENTENCE_END = r"(?<=[.!?])[ \t\r\n]+"


def document_policy_stance(spark: SparkSession, tables_dir: str, load_model: Callable[[], Model], batch_size: int = 64,
                           path: str | None = None) -> DataFrame:
    """Policy stance of every corpus file: its share of hawkish less that of dovish sentences.

    ``load_model`` gives a function from sentences to scores for dovish, hawkish and
    neutral.  Sentences without a letter don't count; all others are written with
    their labels.
    """
    files = load(spark, tables_dir, "corpus_files").filter(F.col("value").isNotNull())
    sentences = files.select("file_id", "group_name", F.posexplode(F.split(clean_text(F.col("value")), SENTENCE_END)).alias("place", "sentence"))
    # files differ widely in length, so their sentences are dealt out before the model sees them
    sentences = sentences.filter(F.col("sentence").rlike(r"\p{L}")).repartition("file_id", "place")
    labelled = write_and_reload(classify(sentences, "sentence", load_model, batch_size), "labelled_sentences", path=path)
    hawkish, dovish = (F.count(F.when(F.col("label") == k, 1)) for k in (HAWKISH, DOVISH))
    n = F.count(F.lit(1))
    return labelled.groupBy("file_id", "group_name").agg(
        n.alias("n_sentences"), dovish.alias("n_dovish"), hawkish.alias("n_hawkish"), ((hawkish - dovish) / n).alias("stance"),
        F.avg("confidence").alias("mean_confidence"))

"""Jobs that apply the operators to whole tables and report on every row."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.divergence import source_divergence
from ledgerline.llm.exact_copies import group_exact_copies
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.languages import identify_languages
from ledgerline.llm.letters import remainder
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_copies import group_near_copies
from ledgerline.llm.overlaps import mark_overlaps
from ledgerline.llm.passages import remove_repeated_passages
from ledgerline.llm.pieces import decode_pieces, encode_pieces
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.toxicity import score_toxicity
from ledgerline.session import work_dir
from ledgerline.sources.tables import load

END_OF_TEXT = 2


def store_tokens(docs: DataFrame, order: Sequence[str] = ("doc_id",), tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Writes documents as token files in the given order and tells where each one stands in them.

    ``tokenizer`` is a file in the folder that TOKENIZER_DIR names.
    """
    folder = work_dir(docs.sparkSession, "token_files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as f:
        write_token_files(docs, folder, f.read(), END_OF_TEXT, order)
    stored = read_token_files(docs.sparkSession, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files in id order and tells where each one stands in them."""
    return store_tokens(load(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark: words hit, number and digest of the items."""
    marked = mark_overlaps(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), carry=["doc_id"])
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return marked.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of each document, in the order in which training meets the documents first."""
    mixed = mix_sources(load(spark, tables_dir, "documents"), carry=["doc_id", "source"])
    taken = (F.col("size") * F.col("copies")).alias("taken")
    first = F.array_min("positions").alias("first_position")
    return (mixed.select("doc_id", "size", "source_size", "target", taken, first)
            .repartitionByRange(F.col("first_position").asc_nulls_last(), "doc_id")
            .sortWithinPartitions(F.col("first_position").asc_nulls_last(), "doc_id"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, with the one that stays."""
    return group_near_copies(load(spark, tables_dir, "documents"), similarity=0.85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = load(spark, tables_dir, "documents")
    known = docs.filter(remainder("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))
    held_out = (remainder("doc_id", 4) == 2).alias("held_out")
    return identify_languages(docs, known, carry=["doc_id"]).select("doc_id", held_out, "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    labels = load(spark, tables_dir, "labels").filter(remainder("doc_id", 5) != 0)
    scored = score_toxicity(
        load(spark, tables_dir, "documents"), labels.select("doc_id", F.col("toxic").alias("label")), carry=["doc_id"])
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, with the one that stays."""
    return group_exact_copies(load(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages that stand earlier in the corpus are cut out."""
    cut = remove_repeated_passages(load(spark, tables_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return cut.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept_text", 256).alias("kept_sha256"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model learnt from six sevenths of them."""
    return score_texts(load(spark, tables_dir, "documents"), remainder("doc_id", 7) == 2)


def source_word_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return source_divergence(load(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them.

    ``model`` is a file in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], model), "rb") as f:
        content = f.read()
    decoded = decode_pieces(encode_pieces(load(spark, tables_dir, "documents"), content, carry=["doc_id"]), content)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))

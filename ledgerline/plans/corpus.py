"""Pretraining corpus jobs: profile, cleanup, blocks and masked-LM examples."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import ws_token_count, ws_tokens
from ledgerline.operators import corpus as C
from ledgerline.operators.tokens import json_tokenizer, library_pieces, piece_table, word_table
from ledgerline.session import work_dir
from ledgerline.sources.tables import load
from ledgerline.sources.writers import write_and_reload, write_version

SPECIALS = ("<s>", "</s>")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "corpus_files").filter(F.col("value").isNotNull())


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, tokens and longest document per group plus a total row (group NULL)."""
    docs = _documents(spark, tables_dir).select("group_name", ws_token_count("value").cast("long").alias("n"))
    return docs.rollup("group_name").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n_tokens"), F.max("n").alias("max_tokens")
    )


def corpus_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of document token counts per group."""
    docs = _documents(spark, tables_dir).select("group_name", ws_token_count("value").cast("long").alias("n"))
    q = docs.groupBy("group_name").agg(F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("group_name", *[F.get("q", i).cast("long").alias(c) for i, c in enumerate(["p50", "p90", "p99"])])


def corpus_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per group (HyperLogLog++, partial aggregation per task)."""
    toks = _documents(spark, tables_dir).select("group_name", F.explode(ws_tokens("value")).alias("token"))
    return toks.groupBy("group_name").agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_est"))


def corpus_text_cleanup(spark: SparkSession, tables_dir: str, steps: Sequence[str] = C.CLEANUP_STEPS,
                        path: str | None = None) -> DataFrame:
    """Cleaned corpus text with character counts, written partitioned by group."""
    docs = _documents(spark, tables_dir).select("file_id", "group_name", C.clean_text(F.col("value"), steps).alias("text"))
    out = docs.withColumn("n_chars", F.length("text").cast("long"))
    return write_and_reload(out, "corpus_clean", by=["group_name"], path=path)


def corpus_blocks(spark: SparkSession, tables_dir: str, body: int = C.BLOCK_BODY) -> DataFrame:
    docs = _documents(spark, tables_dir).select("file_id", "group_name", ws_tokens("value").alias("tokens"))
    return C.token_blocks(docs, "tokens", body, *SPECIALS)


def mlm_corpus_blocks(spark: SparkSession, tables_dir: str, body: int = C.BLOCK_BODY, path: str | None = None) -> DataFrame:
    """Fixed 512-token blocks per file, written partitioned by group.

    Each run into the same path writes a new version, so a rerun after a stop
    replaces the blocks instead of repeating them.
    """
    blocks = corpus_blocks(spark, tables_dir, body)
    return write_version(blocks, path or work_dir(spark, "mlm_blocks"), by=["group_name"])


def corpus_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that share their exact text with another file, with the lowest id and the size of their set.

    Only digests of the texts are compared, and sets are counted before they
    meet their files, so a text with very many copies stays cheap.
    """
    files = _documents(spark, tables_dir).select("file_id", "group_name", "file_path", F.sha2("value", 256).alias("digest"))
    files = write_and_reload(files, "corpus_digests")
    sets = files.groupBy("digest").agg(F.min("file_id").alias("first_file_id"), F.count(F.lit(1)).alias("n_files"))
    return files.join(sets.filter("n_files > 1"), "digest").drop("digest")


def mlm_masked_examples(spark: SparkSession, tables_dir: str, p: float = 0.15, seed: int = 0, epoch: int = 0) -> DataFrame:
    """Masked-LM inputs and labels for every block."""
    blocks = mlm_corpus_blocks(spark, tables_dir)
    vocab = write_and_reload(C.block_vocabulary(blocks, SPECIALS), "mlm_vocabulary")
    size = vocab.count()
    return C.mask_blocks(blocks, vocab, max(size, 1), p, seed, epoch, SPECIALS)


def corpus_pieces(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every word of the corpus files and its subword pieces; the word and the piece table are written.

    ``tokenizer`` is a tokenizer's JSON file, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names.  It sees each distinct word once.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        segment = library_pieces(json_tokenizer(f.read()))
    files = load(spark, tables_dir, "corpus_files").filter(F.col("value").isNotNull())
    words = write_and_reload(word_table(files, "file_id", "value"), "corpus_words")
    return write_and_reload(piece_table(words, "file_id", segment), "corpus_pieces")

"""Evidence retrieval: ranking saved scores, recall, context building and TF-IDF.

Every per-report step is keyed by the report id.  Rankings partition by id
(a per-group sort, never a global one), context selection collects at most a
handful of items per id, and TF-IDF is fitted inside each report's row, so no
report's vocabulary is shuffled or passes through the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import chain
from functools import reduce
from math import log, sqrt
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.arrays import let
from ledgerline.functions.hashing import global_position, seeded_hash
from ledgerline.functions.text import delete_fillers, space_words, strip_ws
from ledgerline.operators.reports import key_index, key_kind, row_sentence

TOP_K = 5
WORD_BUDGET = 290
MAX_ITEMS = 3
FILLER_RUN = "............"


def first_scores(scores: DataFrame) -> DataFrame:
    """The first score (lowest batch_pos) per (report_id, cand_key), as raw logit_1.

    Repeated scores are merged before the shuffle, so a candidate scored very
    often doesn't reach one task whole.
    """
    first = scores.groupBy("report_id", "cand_key").agg(F.min(F.struct("batch_pos", "logit_0", "logit_1")).alias("_f"))
    return first.select("report_id", "cand_key", F.col("_f.logit_0").alias("logit_0"),
                        F.col("_f.logit_1").alias("score"))


def rank_scores(first: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank per report: score descending, text before table, then lower index."""
    df = first.withColumn("kind", key_kind(F.col("cand_key"))).withColumn("idx", key_index(F.col("cand_key")))
    w = Window.partitionBy("report_id").orderBy(
        F.col("score").desc(), F.when(F.col("kind") == "text", 0).otherwise(1), F.col("idx")
    )
    df = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return df.select("report_id", "cand_key", "kind", F.col("idx").cast("int"), "score", "rank",
                     (F.col("rank") <= k).alias("in_top"))


def recall_at(ranked: DataFrame, gold: DataFrame, ks: Sequence[int] = (3, 5)) -> DataFrame:
    """Mean over questions of (gold keys ranked <= k) / (gold keys), per k.

    ``ranked``: report_id, cand_key, rank.  ``gold``: id, cand_key (distinct).
    A question without scores has recall 0.
    """
    j = gold.join(
        ranked.select(F.col("report_id").alias("id"), "cand_key", "rank"), on=["id", "cand_key"], how="left"
    )
    per_q = j.groupBy("id").agg(
        F.count(F.lit(1)).alias("_g"),
        *[F.count(F.when(F.col("rank") <= k, 1)).alias(f"_h{k}") for k in ks],
    )
    return per_q.agg(
        *[F.avg(F.col(f"_h{k}") / F.col("_g")).alias(f"recall_at_{k}") for k in ks],
        F.count(F.lit(1)).alias("n_questions"),
    )


def reading_order(kind: Column, idx: Column, n_pre: Column) -> Column:
    """Sort key placing pre-text sentences, then table rows, then post-text sentences."""
    section = F.when(kind == "table", 1).when(idx < n_pre, 0).otherwise(2)
    return F.struct(section.alias("section"), idx.alias("idx"))


def assemble_context(items: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Join chosen items per id in reading order: each followed by a space, trimmed, fillers deleted.

    ``items``: id, cand_key, text, _order (from ``reading_order``).  At most a
    few items are chosen per id, so collecting them per id is bounded.
    """
    g = items.groupBy("id", *extra).agg(F.array_sort(F.collect_list(F.struct("_order", "cand_key", "text"))).alias("_it"))
    ctx = F.array_join(F.transform("_it", lambda x: F.concat(x["text"], F.lit(" "))), "")
    return g.select(
        "id", *extra,
        F.transform("_it", lambda x: x["cand_key"]).alias("context_keys"),
        delete_fillers(strip_ws(ctx)).alias("context"),
    )


def budget_walk(ordered: DataFrame, start_count: Column, start_words: Column, by: str = "id",
                order: Sequence[Column] = ()) -> DataFrame:
    """Keep candidates in ``order`` while count <= 3 and running words stay strictly below the budget.

    Words are single-space split counts (empty strings count), always >= 1,
    so the running total only grows and the first overflow ends the walk.
    """
    w = Window.partitionBy(by).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = ordered.withColumn("_n", F.row_number().over(w)).withColumn(
        "_w", F.sum(F.size(space_words(F.col("text")))).over(run)
    )
    keep = (start_count + F.col("_n") <= MAX_ITEMS) & (start_words + F.col("_w") < WORD_BUDGET)
    return df.filter(keep).drop("_n", "_w")


def window_starts(words: Column, stride: int) -> Column:
    """Starts 0, stride, ... of windows, while start < n - 1."""
    n = F.size(words)
    return F.when(n > 1, F.sequence(F.lit(0), n - 2, F.lit(stride))).otherwise(F.array().cast("array<int>"))


def window_text(words: Column, start: Column, size: int) -> Column:
    return F.array_join(F.slice(words, start + 1, size), " ")


def gold_per_window(words: Column, gold: Column, size: int, stride: int) -> Column:
    """Per window its start and how many of the report's gold texts it contains.

    Windows are cut one at a time inside the row, so overlapping copies of the
    text are never stored or shuffled.
    """
    def count(bound: Column, s: Column) -> Column:
        return let(window_text(bound, s, size), lambda text: F.struct(
            s.alias("start"), F.size(F.filter(gold, lambda g: F.contains(text, g["text"]))).alias("n_gold")))

    return let(words, lambda bound: F.transform(window_starts(bound, stride), lambda s: count(bound, s)))


def report_full_text(pre: Column, table: Column, post: Column) -> Column:
    """Pre-text, body table rows (no header) and post-text as one text, before filler removal."""
    header = F.get(table, 0)
    body = F.when(F.size(table) > 1, F.slice(table, F.lit(2), F.size(table))).otherwise(F.array().cast("array<array<string>>"))
    table_text = strip_ws(F.array_join(F.transform(body, lambda r: F.concat(row_sentence(header, r), F.lit(" "))), ""))
    return F.concat(
        F.array_join(F.coalesce(pre, F.array()), " "), F.lit(" "), table_text, F.lit(" "),
        F.array_join(F.coalesce(post, F.array()), " "),
    )


# --------------------------------------------------------------------------- TF-IDF

# Letters, digits and the underscore; accents that stand alone and other connectors separate terms.
TERM_RE = r"[\p{L}\p{N}_]{2,}"


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_RE), 0)


def question_cosines(question: Column, texts: Column, stop_words: Sequence[str] = ()) -> Column:
    """TF-IDF cosine of each text with the question, fitted on these texts.

    idf = ln((1 + n) / (1 + df)) + 1 with n the number of texts; question terms that
    no text has are ignored, in the norm too.  Without a shared term the cosine is 0.
    """
    left_out = frozenset(stop_words)

    @F.udf("array<double>")
    def cosines(asked, found):
        def count(words: str) -> Counter:
            return Counter(w for w in words.split(" ") if w and w not in left_out)

        def total(values):
            return reduce(add, values, 0.0)

        counts = [count(words) for words in found]
        held = Counter(chain.from_iterable(counts))
        idf = {t: log((1 + len(counts)) / (1 + n)) + 1 for t, n in held.items()}
        wanted = {t: n * idf[t] for t, n in count(asked).items() if t in idf}
        norm = sqrt(total(w * w for _, w in sorted(wanted.items())))
        out = []  # sums run in the order of terms, so texts with the same terms tie
        for own in counts:
            dot = total(own[t] * idf[t] * w for t, w in sorted(wanted.items()) if t in own)
            out.append(dot / (sqrt(total((n * idf[t]) * (n * idf[t]) for t, n in sorted(own.items()))) * norm) if dot else 0.0)
        return out

    def words(text: Column) -> Column:  # terms hold no spaces
        return F.coalesce(F.array_join(terms(text), " "), F.lit(""))

    return cosines(words(question), F.transform(texts, words))


def tfidf_by_report(lists: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """id, cand_key and TF-IDF cosine of every candidate with its report's question.

    ``lists`` has one row per report: id, question and ``candidates``, an array of
    cand_key and text.  Terms are counted inside the row, so nothing is shuffled or
    sorted and a task holds a few reports at a time.
    """
    texts = F.transform("candidates", lambda c: c["text"])
    scored = lists.select("id", F.transform("candidates", lambda c: c["cand_key"]).alias("cand_key"),
                          question_cosines(F.col("question"), texts, stop_words).alias("score"))
    return scored.select("id", F.inline(F.arrays_zip("cand_key", "score")))


def tfidf_scores(cands: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """``tfidf_by_report`` for candidates in rows of their own (id, cand_key, text, question).

    Texts under the same key count as one.  The candidates are partitioned by report id once.
    """
    whole = cands.select("id", "cand_key", "text", "question").repartition("id").groupBy("id", "cand_key").agg(
        F.array_join(F.collect_list("text"), " ").alias("text"), F.max("question").alias("question"))
    return tfidf_by_report(whole.groupBy("id").agg(
        F.max("question").alias("question"), F.collect_list(F.struct("cand_key", "text")).alias("candidates")), stop_words)


def sample_negatives(negatives: DataFrame, n_keep: int, seed: int, epoch: int) -> DataFrame:
    """The first ``n_keep`` negatives in a seeded global order of (id, cand_key)."""
    h = seeded_hash(F.lit(seed), F.lit(epoch), F.col("id"), F.col("cand_key"))
    ranked = global_position(negatives.withColumn("_tie", F.concat_ws("\u0000", "id", "cand_key")), h, "_tie",
                             out="_pos")
    return ranked.filter(F.col("_pos") < n_keep).drop("_pos", "_tie")


def pair_tokens(question: Column, text: Column, max_len: int) -> Column:
    """'[CLS]' question '[SEP]' candidate, cut to max_len with a closing '[SEP]' on truncation."""
    def toks(c: Column) -> Column:
        return F.filter(F.split(F.coalesce(c, F.lit("")), " "), lambda t: t != "")

    full = F.concat(F.array(F.lit("[CLS]")), toks(question), F.array(F.lit("[SEP]")), toks(text))
    return F.when(F.size(full) > max_len, F.concat(F.slice(full, 1, max_len - 1), F.array(F.lit("[SEP]")))).otherwise(full)


def padded_mask(length: Column, max_len: int) -> Column:
    return F.concat(F.array_repeat(F.lit(1), length), F.array_repeat(F.lit(0), F.lit(max_len) - length))


def has_filler_run(c: Column) -> Column:
    return F.contains(c, F.lit(FILLER_RUN))

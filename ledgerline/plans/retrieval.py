"""Jobs from report records to ranked evidence, generator contexts and recall."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.arrays import let
from ledgerline.functions.hashing import seeded_hash
from ledgerline.functions.numbers import decimal_or_null
from ledgerline.functions.text import code_point_pieces, delete_fillers, space_words, strip_ws
from ledgerline.operators import retrieval as RT
from ledgerline.operators.metrics import softmax_cross_entropy
from ledgerline.operators.reports import (
    candidate_lists,
    candidates,
    distinct_reports,
    gold_keys,
    key_index,
    key_kind,
    linearize_tables,
    row_sentence,
    validate_reports,
    with_copy_count,
    with_evidence_text,
)
from ledgerline.sources.tables import load
from ledgerline.sources.writers import write_and_reload, write_dataset


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_reports(load(spark, tables_dir, "reports"))


def _question_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports(spark, tables_dir).filter(F.col("qa").isNotNull())


def report_validation(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Status per distinct report id; accepted reports and rejected ids are written out."""
    reports = load(spark, tables_dir, "reports")
    status = write_and_reload(validate_reports(reports), "report_status", path=path)
    accepted = with_copy_count(reports).filter(
        (F.col("_copies") == 1) & (F.size("table") > 0) & F.col("qa").isNotNull()
    ).drop("_copies")
    write_dataset(accepted, "reports_clean")
    write_dataset(status.filter(F.col("status") == "rejected").select("id", "reason"), "reports_rejected")
    return status


def table_linearization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table row of every report as one templated sentence."""
    return linearize_tables(load(spark, tables_dir, "reports"))


def evidence_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence and table row of each report with its question, unlabelled (-1)."""
    return candidates(_question_reports(spark, tables_dir)).withColumn("label", F.lit(-1))


def ranked_evidence(spark: SparkSession, tables_dir: str, k: int = RT.TOP_K) -> DataFrame:
    return RT.rank_scores(RT.first_scores(load(spark, tables_dir, "evidence_scores")), k)


def evidence_ranking(spark: SparkSession, tables_dir: str, k: int = RT.TOP_K, path: str | None = None) -> DataFrame:
    """Saved retriever scores ranked per report; written as a table."""
    return write_and_reload(ranked_evidence(spark, tables_dir, k), "evidence_ranking", path=path)


def retrieval_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall at 3 and 5 of the saved retriever scores."""
    gold = gold_keys(_reports(spark, tables_dir))
    return RT.recall_at(ranked_evidence(spark, tables_dir), gold)


def retriever_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-entropy of first logits against gold relevance, per report and overall."""
    reps = _reports(spark, tables_dir).filter(F.size("qa.gold_inds") > 0).select(F.col("id").alias("report_id"))
    gold = gold_keys(_reports(spark, tables_dir)).select(F.col("id").alias("report_id"), "cand_key",
                                                          F.lit(1).alias("label"))
    first = RT.first_scores(load(spark, tables_dir, "evidence_scores"))
    kept = first.join(reps, "report_id", "left_semi").join(gold, ["report_id", "cand_key"], "left")
    loss = softmax_cross_entropy(F.array("logit_0", "score"), F.coalesce("label", F.lit(0)))
    kept = kept.select("report_id", loss.alias("loss"))
    return kept.rollup("report_id").agg(F.count(F.lit(1)).alias("n_cands"), F.avg("loss").alias("mean_loss"))


def _top_items(ranked: DataFrame, reps: DataFrame):
    """Top-5 evidence with candidate text and reading-order key, plus question reports."""
    top = ranked.filter("in_top").select(
        F.col("report_id").alias("id"), "cand_key", "kind", "idx", "score", "rank"
    )
    meta = reps.select("id", F.col("qa.question").alias("question"), F.size("pre_text").alias("n_pre"))
    return with_evidence_text(top, reps), meta, top.select("id").distinct()


def _finish(items: DataFrame, meta: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Context per id with items, or per id of ``ids`` (an id with nothing taken gets an empty context)."""
    items = items.withColumn("_order", RT.reading_order(F.col("kind"), F.col("idx"), F.col("n_pre")))
    ctx = RT.assemble_context(items)
    out = ctx.join(meta, "id") if ids is None else ids.join(meta, "id").join(ctx, "id", "left")
    return out.select(
        "id", F.coalesce("context_keys", F.array().cast("array<string>")).alias("context_keys"),
        F.concat(F.col("question"), F.lit(" [SEP] "), F.coalesce("context", F.lit(""))).alias("input_text"),
    )


def contexts_of(ranked: DataFrame, reports: DataFrame) -> DataFrame:
    """Context keys and generator input of every report that has ranked evidence."""
    top, meta, scored_ids = _top_items(ranked, reports)
    order = [F.col("score").desc(), F.when(F.col("kind") == "table", 0).otherwise(1), F.col("rank")]
    taken = RT.budget_walk(top, F.lit(0), F.lit(0), order=order)
    return _finish(taken, meta, scored_ids)


def generator_context(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Generator input from the top retrieved evidence under a count and word budget."""
    contexts = contexts_of(ranked_evidence(spark, tables_dir), _question_reports(spark, tables_dir))
    return write_and_reload(contexts, "generator_context", path=path)


def train_context_with_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All gold evidence, topped up with the best non-gold top-5 candidates under the budget."""
    reps = _question_reports(spark, tables_dir)
    top, meta, _ = _top_items(ranked_evidence(spark, tables_dir), reps)
    gold = reps.select("id", F.posexplode("qa.gold_inds").alias("_gpos", "g")).select(
        "id", F.col("g.key").alias("cand_key"), F.col("g.text").alias("text"),
    )
    gold = gold.withColumn("kind", key_kind(F.col("cand_key"))).withColumn("idx", key_index(F.col("cand_key")))
    start = reps.filter(F.size("qa.gold_inds") > 0).select(
        "id",
        F.size("qa.gold_inds").alias("_g"),
        F.size(space_words(F.array_join(F.transform("qa.gold_inds", lambda g: F.coalesce(g["text"], F.lit(""))), "")))
        .alias("_w0"),
    )
    fill = top.join(gold.select("id", "cand_key"), ["id", "cand_key"], "left_anti").join(start, "id")
    order = [F.col("score").desc(), F.when(F.col("kind") == "table", 0).otherwise(1), F.col("rank")]
    taken = RT.budget_walk(fill, F.col("_g"), F.col("_w0"), order=order)
    cols = ["id", "cand_key", "kind", "idx", "text"]
    items = gold.join(start.select("id"), "id").select(*cols).unionByName(taken.select(*cols))
    items = items.join(meta.select("id", "n_pre"), "id")
    # every id here has at least one gold item, so each gets a context
    return _finish(items, meta)


def context_by_kind(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """For each kind, the best n candidates of that kind in index order, no budget."""
    ranked = ranked_evidence(spark, tables_dir).select(F.col("report_id").alias("id"), "cand_key", "kind", "idx", "rank")
    w = Window.partitionBy("id", "kind").orderBy("rank")
    best = ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")
    best = with_evidence_text(best, _question_reports(spark, tables_dir))
    g = best.groupBy("id", "kind").agg(F.array_sort(F.collect_list(F.struct("idx", "cand_key", "text"))).alias("_it"))
    return g.select(
        "id", "kind",
        F.transform("_it", lambda x: x["cand_key"]).alias("context_keys"),
        F.array_join(F.transform("_it", lambda x: x["text"]), " ").alias("context"),
    )


def _full_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    reps = _reports(spark, tables_dir).filter(F.col("table").isNotNull())
    return reps.select("id", "qa", RT.report_full_text(F.col("pre_text"), F.col("table"), F.col("post_text")).alias("raw_text"))


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", space_words(delete_fillers(F.col("raw_text"))))


def _windows(texts: DataFrame, size: int, stride: int) -> DataFrame:
    rows = _with_words(texts).select("id", "words", F.explode(RT.window_starts(F.col("words"), stride)).alias("start"))
    return rows.select("id", "start", RT.window_text(F.col("words"), F.col("start"), size).alias("text"))


def sliding_passages(spark: SparkSession, tables_dir: str, size: int = 200, stride: int = 30) -> DataFrame:
    """Overlapping fixed-size word windows over each report's full text."""
    return _windows(_full_texts(spark, tables_dir), size, stride)


def passage_coverage(spark: SparkSession, tables_dir: str, size: int = 200, stride: int = 30,
                     training: bool = False) -> DataFrame:
    """Gold sentences contained in each window, positive windows and the share of covered questions."""
    gold = F.coalesce("qa.gold_inds", F.array())
    rows = _with_words(_full_texts(spark, tables_dir)).select(
        "id", F.col("qa").isNotNull().alias("asked"), RT.has_filler_run(F.col("raw_text")).alias("filler"),
        F.size(gold).alias("n_all"), RT.gold_per_window(F.col("words"), gold, size, stride).alias("windows"))
    rows = rows.withColumn("covered", F.exists("windows", lambda w: w["n_gold"] == F.col("n_all")))
    rows = write_and_reload(rows, "passage_coverage")
    # one scalar for the whole table, attached to every row
    share = rows.filter("asked").agg(F.avg(F.col("covered").cast("double"))).first()[0]
    if training:
        rows = rows.filter("covered and not filler")
    return rows.select("id", "n_all", F.explode("windows").alias("w")).select(
        "id", "w.start", "w.n_gold", (F.col("w.n_gold") == F.col("n_all")).alias("positive"),
        F.lit(share).cast("double").alias("covered_share"))


def sliding_window_inputs(spark: SparkSession, tables_dir: str, size: int = 200, stride: int = 30, seed: int = 0,
                          path: str | None = None) -> DataFrame:
    """Generator input from one window per question, written as a table.

    The window is drawn at random from those that hold all gold evidence; if
    there is none, it is the first of those that hold most.
    """
    gold = F.coalesce("qa.gold_inds", F.array())
    rows = _with_words(_full_texts(spark, tables_dir)).filter(F.col("qa").isNotNull()).select(
        "id", F.col("qa.question").alias("question"), F.size(gold).alias("n_all"), "words",
        RT.gold_per_window(F.col("words"), gold, size, stride).alias("windows")).filter(F.size("windows") > 0)
    positive = F.filter("windows", lambda w: w["n_gold"] == F.col("n_all"))
    fullest = F.filter("windows", lambda w: w["n_gold"] == F.array_max(F.transform("windows", lambda v: v["n_gold"])))
    drawn = let(positive, lambda p: F.when(F.size(p) > 0, F.get(p, F.pmod(
        seeded_hash(F.lit(seed), "id"), F.greatest(F.size(p), F.lit(1))).cast("int"))).otherwise(F.get(fullest, 0)))
    rows = rows.withColumn("w", drawn)
    context = strip_ws(delete_fillers(strip_ws(RT.window_text(F.col("words"), F.col("w.start"), size))))
    out = rows.select("id", "w.start", "w.n_gold", (F.col("w.n_gold") == F.col("n_all")).alias("positive"),
                      F.concat("question", F.lit(" [SEP] "), context).alias("input_text"))
    return write_and_reload(out, "sliding_window_inputs", path=path)


def _gold_input(reps: DataFrame) -> DataFrame:
    ctx = F.array_join(F.transform("qa.gold_inds", lambda g: F.concat(F.coalesce(g["text"], F.lit("")), F.lit(" "))), "")
    return reps.select("id", F.lit("gold").alias("mode"), F.col("qa.question").alias("question"), ctx.alias("_ctx"))


def _plain_input(reps: DataFrame) -> DataFrame:
    body = F.when(F.size("table") > 1, F.slice("table", F.lit(2), F.size("table"))).otherwise(F.array().cast("array<array<string>>"))
    header = F.get(F.col("table"), 0)
    rows = F.array_join(F.transform(body, lambda r: row_sentence(header, r)), "")
    ctx = F.concat(
        F.array_join(F.coalesce("pre_text", F.array()), " "), F.lit(" "),
        F.array_join(F.coalesce("post_text", F.array()), " "), F.lit(" "), rows,
    )
    return reps.select("id", F.lit("none").alias("mode"), F.col("qa.question").alias("question"), ctx.alias("_ctx"))


def generator_input_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    reps = _question_reports(spark, tables_dir)
    both = _gold_input(reps).unionByName(_plain_input(reps))
    ctx = strip_ws(delete_fillers(strip_ws(F.col("_ctx"))))
    return both.select("id", "mode", F.concat(F.col("question"), F.lit(" [SEP] "), ctx).alias("input_text"))


def generator_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question plus context text in the gold-evidence and no-retriever modes."""
    return generator_input_rows(spark, tables_dir)


SPECIAL_PIECES = ("[CLS]", "[SEP]", "[PAD]", "[UNK]", "[MASK]")


def generator_input_pieces(spark: SparkSession, tables_dir: str, special: Sequence[str] = SPECIAL_PIECES,
                           tokenizer: Callable[[Column], Column] = code_point_pieces) -> DataFrame:
    """Words of every generator input and their pieces with offsets; both tables are written."""
    def pieces(word: Column) -> Column:
        bracketed = word.startswith("[") & word.endswith("]")
        return F.when(bracketed, F.array(F.when(word.isin(*special), word).otherwise(F.lit("[UNK]")))).otherwise(tokenizer(word))

    words = generator_input_rows(spark, tables_dir).select(
        "id", "mode", F.transform(space_words("input_text"), lambda w, i: F.struct(
            i.alias("word_idx"), w.alias("word"), pieces(w).alias("pieces"))).alias("words"))
    words = write_and_reload(words, "generator_input_words")
    rows = F.flatten(F.transform("words", lambda w: F.transform(w["pieces"], lambda p, i: F.struct(
        w["word_idx"].alias("word_idx"), i.alias("piece_idx"), w["word"].alias("word"), p.alias("piece")))))
    out = words.select("id", "mode", F.posexplode(rows).alias("offset", "p"))
    return write_and_reload(out.select("id", "mode", "p.*", "offset"), "generator_input_pieces")


def operand_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of each gold-mode generator input with word positions, then row labels found in it."""
    inputs = generator_input_rows(spark, tables_dir).filter(F.col("mode") == "gold")
    words = inputs.select("id", "mode", "input_text", F.posexplode(space_words(F.col("input_text"))).alias("pos", "w"))
    is_num = F.col("w").endswith("%") | decimal_or_null(F.regexp_replace("w", ",", "")).isNotNull()
    nums = words.filter(is_num).select(
        "id", "mode",
        F.explode(F.when(F.col("w").startswith("."), F.array(
            F.struct(F.col("w").alias("operand"), F.col("pos").alias("position"), (F.col("pos") * 2).alias("k")),
            F.struct(F.substring(F.col("w"), F.lit(2), F.length("w")).alias("operand"), (F.col("pos") + 1).alias("position"),
                     (F.col("pos") * 2 + 1).alias("k")),
        )).otherwise(F.array(F.struct(F.col("w").alias("operand"), F.col("pos").alias("position"),
                                      (F.col("pos") * 2).alias("k"))))).alias("o"),
    ).select("id", "mode", F.lit(0).alias("_part"), F.col("o.k").alias("_k"), F.col("o.operand").alias("operand"),
             F.col("o.position").cast("int").alias("position"))
    reps = _question_reports(spark, tables_dir).select("id", "table")
    labels = inputs.join(reps, "id").select("id", "mode", "input_text", F.posexplode("table").alias("r", "row"))
    labels = labels.select("id", "mode", "input_text", "r", F.get("row", 0).alias("label")).filter(
        (F.col("label") != "") & F.contains(F.col("input_text"), F.col("label"))
    )
    labels = labels.groupBy("id", "mode", "label").agg(F.min("r").alias("_k")).select(
        "id", "mode", F.lit(1).alias("_part"), "_k", F.col("label").alias("operand"), F.lit(None).cast("int").alias("position")
    )
    allops = nums.unionByName(labels)
    # numbers in word order (a '.5' word is followed by its derived '5'), then row labels in row order
    w = Window.partitionBy("id", "mode").orderBy("_part", "_k")
    return allops.select("id", "mode", (F.row_number().over(w) - 1).cast("int").alias("ordinal"), "operand", "position")


def tfidf_evidence_scores(spark: SparkSession, tables_dir: str, stop_words=()) -> DataFrame:
    """TF-IDF cosine of every candidate with its question, fitted per report."""
    return RT.tfidf_by_report(candidate_lists(_question_reports(spark, tables_dir)), stop_words)


def tfidf_retrieval_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall at 3 and 5 of the TF-IDF retriever."""
    scores = tfidf_evidence_scores(spark, tables_dir).select(F.col("id").alias("report_id"), "cand_key", "score")
    ranked = RT.rank_scores(scores)
    return RT.recall_at(ranked, gold_keys(_reports(spark, tables_dir)))


def training_pairs(spark: SparkSession, tables_dir: str, rate: int = 3, seed: int = 42, epoch: int = 0,
                   mode: str = "sample", reports: DataFrame | None = None) -> DataFrame:
    reps = reports if reports is not None else _question_reports(spark, tables_dir)
    cands = candidates(reps)
    pos = reps.select("id", F.col("qa.question").alias("question"), F.explode("qa.gold_inds").alias("g")).select(
        "id", F.col("g.key").alias("cand_key"), "question", F.col("g.text").alias("text"), F.lit(1).alias("label")
    )
    gold = gold_keys(reps)
    neg = cands.join(gold, ["id", "cand_key"], "left_anti").select(
        "id", "cand_key", "question", "text", F.lit(0).alias("label")
    )
    if mode != "all":
        n_pos = pos.count()
        neg = RT.sample_negatives(neg, rate * n_pos, seed, epoch)
    return pos.unionByName(neg)


def retriever_training_pairs(spark: SparkSession, tables_dir: str, rate: int = 3, seed: int = 42, epoch: int = 0,
                             mode: str = "sample", path: str | None = None) -> DataFrame:
    """All gold positives plus a global seeded sample of rate x positives negatives, written for the scorer."""
    pairs = training_pairs(spark, tables_dir, rate, seed, epoch, mode)
    return write_and_reload(pairs, f"retriever_pairs_epoch{epoch}", path=path)


def retriever_pair_encoding(spark: SparkSession, tables_dir: str, max_len: int = 512, pad: str = "[PAD]") -> DataFrame:
    """Question and candidate as one token sequence with its mask, both padded to max_len."""
    cands = candidates(_question_reports(spark, tables_dir))
    toks = cands.select("id", "cand_key", RT.pair_tokens(F.col("question"), F.col("text"), max_len).alias("tokens"))
    toks = toks.withColumn("length", F.size("tokens").cast("int"))
    padded = F.concat("tokens", F.array_repeat(F.lit(pad), F.lit(max_len) - F.col("length")))
    return toks.select("id", "cand_key", padded.alias("tokens"), RT.padded_mask(F.col("length"), max_len).alias("input_mask"), "length")

"""Report records: validation, de-duplication, table text and candidates.

A report row holds one page of a filing (sentences before and after a
table, the table itself) and one question about it.  Ids are the join key of
every retrieval and arithmetic job, so they must be unique: exact repeated
rows collapse to one, and an id whose copies differ is rejected rather than
resolved arbitrarily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import collapse_spaces

REPORT_COLUMNS = ["id", "filename", "pre_text", "post_text", "table", "qa"]


def _digest() -> Column:
    return F.sha2(F.to_json(F.struct(*REPORT_COLUMNS[1:]), {"ignoreNullFields": "false"}), 256)


def with_copy_count(reports: DataFrame) -> DataFrame:
    """One row per id; ``_copies`` is 1 if all rows of the id are exact copies, else 2.

    Rows differ exactly if the smallest and the largest digest of their content
    do.  Both are merged before the shuffle, so an id with very many copies
    sends one row per task.
    """
    rows = reports.select("id", F.struct(_digest().alias("digest"), F.struct(*REPORT_COLUMNS[1:]).alias("content")).alias("_row"))
    per_id = rows.groupBy("id").agg(F.min_by("_row", "_row.digest").alias("_row"), F.max("_row.digest").alias("_last"))
    return per_id.select("id", "_row.content.*", F.when(F.col("_row.digest") == F.col("_last"), 1).otherwise(2).alias("_copies"))


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per id; ids whose copies differ are left out."""
    return with_copy_count(reports).filter(F.col("_copies") == 1).drop("_copies")


def validate_reports(reports: DataFrame) -> DataFrame:
    """Status per distinct id: ok, or rejected with a reason.

    duplicate_id beats no_table, which beats no_question; gold fields never
    reject a record.
    """
    def size(column: str) -> Column:
        return F.coalesce(F.size(column), F.lit(0)).cast("int")

    # differing copies give one row per id with the smallest counts
    per_id = reports.groupBy("id").agg(
        (F.min(_digest()) != F.max(_digest())).alias("_differ"), F.bool_or(F.col("qa").isNull()).alias("_no_question"),
        F.min(size("pre_text") + size("post_text")).alias("n_text"), F.min(size("table")).alias("n_rows"),
        F.min(size("qa.gold_inds")).alias("n_gold"))
    reason = (
        F.when(F.col("_differ"), F.lit("duplicate_id"))
        .when(F.col("n_rows") == 0, F.lit("no_table"))
        .when(F.col("_no_question"), F.lit("no_question"))
    )
    status = F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
    return per_id.select("id", status.alias("status"), reason.alias("reason"), "n_text", "n_rows", "n_gold")


def row_sentence(header: Column, row: Column) -> Column:
    """One table row as a templated sentence.

    The header's first cell (if non-empty), then 'the <label> of <column> is
    <cell> ;' for each column present in both header and row, with runs of
    spaces collapsed and the ends trimmed.
    """
    n = F.least(F.size(header), F.size(row))
    label = F.coalesce(F.get(row, 0), F.lit(""))
    h0 = F.coalesce(F.get(header, 0), F.lit(""))
    parts = F.when(n <= 1, F.array().cast("array<string>")).otherwise(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda j: F.concat(
                F.lit("the "), label, F.lit(" of "), F.coalesce(F.get(header, j), F.lit("")),
                F.lit(" is "), F.coalesce(F.get(row, j), F.lit("")), F.lit(" ; "),
            ),
        )
    )
    start = F.when(h0 != "", F.concat(h0, F.lit(" "))).otherwise(F.lit(""))
    return collapse_spaces(F.concat(start, F.array_join(parts, "")))


def table_sentences(table: Column) -> Column:
    """Every row of a table (header included) as a templated sentence."""
    header = F.get(table, 0)
    return F.transform(table, lambda r: row_sentence(header, r))


def linearize_tables(reports: DataFrame) -> DataFrame:
    """One row per (id, row_idx) with the row's sentence; exact copies once."""
    r = reports.select("id", "table").filter(F.size("table") > 0).dropDuplicates(["id", "table"])
    return r.select("id", F.posexplode(table_sentences(F.col("table"))).alias("row_idx", "text")).select(
        "id", F.col("row_idx").cast("int"), "text"
    )


def candidates(reports: DataFrame) -> DataFrame:
    """Every sentence and table row of each report, keyed 'text_i' / 'table_i'.

    Sentences index pre_text then post_text in one index space; table rows
    keep their row index, header included.  ``reports`` should already be
    distinct by id.
    """
    base = reports.select(
        "id",
        F.col("qa.question").alias("question"),
        F.concat(F.coalesce("pre_text", F.array()), F.coalesce("post_text", F.array())).alias("_sents"),
        F.coalesce(table_sentences(F.col("table")), F.array().cast("array<string>")).alias("_rows"),
    )
    texts = base.select(
        "id", "question", F.lit("text").alias("kind"), F.posexplode("_sents").alias("idx", "text")
    )
    rows = base.select(
        "id", "question", F.lit("table").alias("kind"), F.posexplode("_rows").alias("idx", "text")
    )
    both = texts.unionByName(rows)
    return both.select(
        "id",
        F.concat(F.col("kind"), F.lit("_"), F.col("idx").cast("string")).alias("cand_key"),
        "kind",
        F.col("idx").cast("int").alias("idx"),
        "question",
        "text",
    )


def candidate_lists(reports: DataFrame) -> DataFrame:
    """The candidates of each report as one array of ``cand_key`` and ``text``, with the report's id and question."""
    def keyed(texts: Column, kind: str) -> Column:
        return F.transform(texts, lambda t, i: F.struct(F.concat(F.lit(kind), i.cast("string")).alias("cand_key"), t.alias("text")))

    none = F.array().cast("array<string>")
    return reports.select("id", F.col("qa.question").alias("question"), F.concat(
        keyed(F.concat(F.coalesce("pre_text", none), F.coalesce("post_text", none)), "text_"),
        keyed(F.coalesce(table_sentences(F.col("table")), none), "table_")).alias("candidates"))


def with_evidence_text(keyed: DataFrame, reports: DataFrame) -> DataFrame:
    """Add question, n_pre and the text behind each row's kind and idx; keys that the report lacks are dropped.

    ``keyed`` holds a few chosen candidates per report (id, kind, idx, ...), so
    only their texts are read out of the report's row.
    """
    chosen = keyed.groupBy("id").agg(F.collect_list(F.struct(*[c for c in keyed.columns if c != "id"])).alias("_keys"))
    sentences = F.concat(F.coalesce("pre_text", F.array()), F.coalesce("post_text", F.array()))
    rows = reports.join(chosen, "id").select(
        "id", F.col("qa.question").alias("question"), F.size(F.coalesce("pre_text", F.array())).alias("n_pre"),
        sentences.alias("_sents"), "table", F.explode("_keys").alias("_k")).select("*", "_k.*").drop("_k")
    row = F.get("table", F.col("idx"))
    text = F.when(F.col("kind") == "table", row_sentence(F.get("table", 0), row)).otherwise(F.get("_sents", F.col("idx")))
    held = F.when(F.col("kind") == "table", F.coalesce(F.size("table"), F.lit(0))).otherwise(F.size("_sents"))
    return rows.filter(F.col("idx") < held).withColumn("text", text).drop("_sents", "table")


def gold_keys(reports: DataFrame) -> DataFrame:
    """Distinct gold keys per id, for reports with at least one."""
    g = reports.select("id", F.explode("qa.gold_inds").alias("g"))
    return g.select("id", F.col("g.key").alias("cand_key")).filter(F.col("cand_key").isNotNull()).distinct()


def key_kind(cand_key: Column) -> Column:
    return F.regexp_extract(cand_key, r"^(text|table)_", 1)


def key_index(cand_key: Column) -> Column:
    return F.regexp_extract(cand_key, r"_([0-9]+)$", 1).cast("int")

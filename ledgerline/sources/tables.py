"""Explicit schemas of the raw dataset tables and a reader for them.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Reading with the declared schema keeps types stable across files and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerline.session import table_path


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STR, INT, LONG, DBL, TS = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()

GOLD_ITEM = _s(("key", STR), ("text", STR))
QA = _s(
    ("question", STR),
    ("program", STR),
    ("program_re", STR),
    ("exe_ans", STR),
    ("gold_inds", ArrayType(GOLD_ITEM)),
)

SCHEMAS: dict[str, StructType] = {
    "corpus_files": _s(
        ("file_id", LONG), ("group_name", STR), ("file_path", STR), ("value", STR), ("modified_at", TS)
    ),
    "tagged_sentences": _s(
        ("sent_id", LONG), ("task", STR), ("split", STR), ("filing_id", LONG), ("sent_idx", INT),
        ("tokens", ArrayType(STR)), ("tags", ArrayType(INT)),
    ),
    "tag_predictions": _s(("sent_id", LONG), ("run_id", STR), ("pred_tags", ArrayType(INT))),
    "sentiment_rows": _s(("row_no", LONG), ("sentences", STR), ("labels", STR)),
    "headline_rows": _s(
        ("row_no", LONG), ("news", STR), ("price_sentiment", STR), ("price_or_not", INT), ("published", STR)
    ),
    "stance_rows": _s(("sent_id", LONG), ("dataset", STR), ("sentence", STR), ("year", INT), ("label", INT)),
    "labeller_replies": _s(
        ("reply_id", LONG), ("dataset", STR), ("seed", INT), ("true_label", INT), ("original_sent", STR),
        ("text_output", STR), ("received_at", TS),
    ),
    "reports": _s(
        ("id", STR), ("filename", STR), ("pre_text", ArrayType(STR)), ("post_text", ArrayType(STR)),
        ("table", ArrayType(ArrayType(STR))), ("qa", QA),
    ),
    "evidence_scores": _s(
        ("score_id", LONG), ("report_id", STR), ("cand_key", STR), ("logit_0", DBL), ("logit_1", DBL),
        ("batch_pos", LONG),
    ),
    "program_predictions": _s(
        ("pred_id", LONG), ("report_id", STR), ("run_id", STR), ("pred_prog", ArrayType(STR)),
        ("ref_prog", ArrayType(STR)), ("log_prob", DBL),
    ),
    "run_results": _s(
        ("dataset", STR), ("model", STR), ("seed", INT), ("learning_rate", DBL), ("batch_size", INT),
        ("val_cross_entropy", DBL), ("val_accuracy", DBL), ("val_f1", DBL), ("test_cross_entropy", DBL),
        ("test_accuracy", DBL), ("test_f1", DBL), ("source_file", STR), ("written_at", TS),
    ),
    "run_history": _s(
        ("run_id", STR), ("epoch", INT), ("loss", DBL), ("val_loss", DBL), ("val_micro_f1", DBL),
        ("val_macro_f1", DBL), ("lr", DBL), ("logged_at", TS),
    ),
}


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))

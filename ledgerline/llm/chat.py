"""Conversations as training text with a loss mask, in Spark expressions only.

Format: ``<|start|>role<|text|>text<|end|>``, one block for each run of turns of
one role, whose further texts follow after ``<|next|>``.  All control strings
begin with ``<|``.  Inside roles and texts a backslash is doubled and ``<|``
becomes ``<\\|``, so they never hold a control string and read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``segments``, an array of (text, loss) whose texts joined are the training text.

    Turns are ordered by ``turn``, ties by role and text.  ``loss`` is true for
    the texts of ``trained_role``, without the control strings around them.
    Null roles and texts count as empty, null conversation ids as one
    conversation.  Repeated rows stay.  Other columns are ignored.
    """
    parts = turns.select(
        "conv_id",
        F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                 escape(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    sorted_turns = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    role, last = escape(F.lit(trained_role)), F.size("turns") - 1

    def segments(t: Column, i: Column) -> Column:
        # a turn opens a block unless the one before has its role, and closes it unless the next one has
        opens = (i == 0) | (F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"] != t["role"])
        closes = (i == last) | (F.col("turns")[F.least(i + 1, last)]["role"] != t["role"])
        head = F.when(opens, F.concat(F.lit("<|start|>"), t["role"], F.lit("<|text|>"))).otherwise(F.lit("<|next|>"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(t["text"].alias("text"), (t["role"] == role).alias("loss")),
            F.struct(F.when(closes, F.lit("<|end|>")).otherwise(F.lit("")).alias("text"), F.lit(False).alias("loss")))

    return sorted_turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def training_text(segments: Column | str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column | str) -> Column:
    """What the loss counts, unescaped and joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column | str) -> Column:
    """The (role, text) turns that a training text was made of."""
    def turns(block: Column) -> Column:
        texts = F.split(F.replace(block, F.lit("<|end|>"), F.lit("")), r"<\|(?:text|next)\|>", -1)
        return F.transform(F.slice(texts, F.lit(2), F.size(texts)),
                           lambda t: F.struct(unescape(texts[0]).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what can be read back: turns and text under the loss mask, as hashes."""
    out = format_conversations(turns).select("conv_id", "segments", training_text("segments").alias("formatted"))
    back = out.select("conv_id", read_turns("formatted").alias("turns"), loss_text("segments").alias("loss"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")

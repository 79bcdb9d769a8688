"""Program generator targets: encode gold programs as ids and decode scores back.

A target id is an operation or control token (14), a constant (30), or 44 plus
the word position of an operand in the generator input.  Encoding joins each
question's gold program tokens with the operands found in its input; decoding
takes, per position, the best-scoring option up to the first 'EOF', on request
only from the options that a well-formed program can have there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.arrays import let
from ledgerline.functions.numbers import number_or_percent
from ledgerline.functions.text import space_words
from ledgerline.operators.arithmetic import flat_steps
from ledgerline.operators.metrics import argmax_first, masked_cross_entropy
from ledgerline.plans.retrieval import _question_reports, generator_input_rows, operand_extraction

# Control and operation tokens of the generator, in id order (ids 0-13).
OPERATION_TOKENS = [
    "EOF", "UNK", "GO", ")",
    "add(", "subtract(", "multiply(", "divide(", "exp(", "greater(",
    "table_sum(", "table_average(", "table_max(", "table_min(",
]
# Constants and step references the generator may emit, in id order (ids 14-43).
CONSTANT_TOKENS = [
    "const_2", "const_1", "const_3", "const_4", "const_5", "const_6", "const_7", "const_8", "const_9",
    "const_10", "const_100", "const_1000", "const_10000", "const_100000", "const_1000000",
    "const_10000000", "const_1000000000", "const_m1",
    "#0", "#1", "#2", "#3", "#4", "#5", "#6", "#7", "#8", "#9", "#10", "none",
]
RESERVED = OPERATION_TOKENS + CONSTANT_TOKENS
MAX_PROGRAM = 30


def program_tokens(program: Column) -> Column:
    """A flat program as generator tokens: 'op(', arg1, arg2, ')' per step, then 'EOF'."""
    steps = flat_steps(program)
    body = F.flatten(F.transform(steps, lambda s: F.array(F.concat(s["op"], F.lit("(")), s["a1"], s["a2"], F.lit(")"))))
    return F.concat(body, F.array(F.lit("EOF")))


def encode_tokens(tokens: Column, operands: Column) -> Column:
    """Token ids: reserved index, else the first operand equal in text, else equal in value.

    ``operands`` holds an operand text or null per word of the input, so an
    operand's id tells where it stands.  Unresolvable tokens get null.
    """
    reserved = F.array(*[F.lit(t) for t in RESERVED])

    def ids(values: Column) -> Column:
        def one(t: Column) -> Column:
            places = [F.array_position(operands, t), F.array_position(values, number_or_percent(t))]
            known = F.when(F.array_position(reserved, t) > 0, F.array_position(reserved, t) - 1)
            for place in places:
                known = F.coalesce(known, F.when(place > 0, place - 1 + len(RESERVED)))
            return known.cast("int")

        return F.transform(tokens, one)

    return let(F.transform(operands, number_or_percent), ids)


def positioned_operands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question an array with one entry per input word: the operand that starts there, else null.

    A row label stands at the word in which it first occurs.  Where several
    operands start at one word, numbers come before labels.
    """
    inputs = generator_input_rows(spark, tables_dir).filter("mode = 'gold'").select("id", "input_text")
    found = operand_extraction(spark, tables_dir).join(inputs, "id")
    before = F.substring(F.col("input_text"), F.lit(1), F.instr(F.col("input_text"), F.col("operand")) - 1)
    found = found.withColumn("place", F.coalesce("position", F.size(space_words(before)) - 1))
    found = found.groupBy("id", "place").agg(F.min_by("operand", "ordinal").alias("operand"))
    found = found.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("place", "operand"))).alias("at"))
    last = F.coalesce(F.array_max(F.map_keys("at")), F.lit(-1))
    words = F.greatest(F.size(space_words("input_text")), last + 1)
    return inputs.join(found, "id", "left").select(
        "id", F.transform(F.sequence(F.lit(0), words - 1), lambda i: F.try_element_at(F.col("at"), i)).alias("operands"))


def program_target_encoding(spark: SparkSession, tables_dir: str, max_len: int = MAX_PROGRAM,
                            training: bool = True) -> DataFrame:
    """Gold program tokens as target ids, with option and program masks.

    The option mask is 0 at input words that are no operand.  ``resolved`` is
    false if an operand isn't in the input or the program is longer than
    ``max_len``; training drops such questions.
    """
    reps = _question_reports(spark, tables_dir).filter(F.col("qa.program").isNotNull()).select(
        "id", program_tokens(F.col("qa.program")).alias("tokens")
    )
    rows = reps.join(positioned_operands(spark, tables_dir), "id").withColumn(
        "target_ids", encode_tokens(F.col("tokens"), F.col("operands")))
    n = F.size("target_ids")
    out = rows.select(
        "id", "tokens", "operands", "target_ids",
        (F.forall("target_ids", lambda x: x.isNotNull()) & (n <= max_len)).alias("resolved"),
        F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.greatest(F.lit(max_len) - n, F.lit(0)))).alias("program_mask"),
        F.concat(F.array_repeat(F.lit(1), len(RESERVED)), F.transform("operands", lambda o: o.isNotNull().cast("int"))).alias("option_mask"),
    )
    return out.filter("resolved") if training else out


def decode_options(scores: DataFrame, by_position: bool = False) -> DataFrame:
    """Per example the tokens of the best option per position up to the first 'EOF'.

    ``scores``: id, logits (array<array<double>>, positions x options) and
    options, the text of each option; the first 14 are ``OPERATION_TOKENS``.
    The earliest option wins a tie.  With ``by_position`` a program can only
    repeat operation or end, operand, operand, ')'.  Also returns the summed
    negative log-probability of the choices among the options allowed.
    """
    n_ops = len(OPERATION_TOKENS)

    def best(v: Column, first: int, count: Column) -> Column:
        return let(F.slice(v, first + 1, count), lambda a: let(F.array_max(a), lambda top: F.struct(
            (argmax_first(a) + first).alias("k"),
            F.log(F.aggregate(a, F.lit(0.0), lambda s, x: s + F.exp(x - top))).alias("nll"))))

    def pick(v: Column, p: Column) -> Column:
        if not by_position:
            return best(v, 0, F.size(v))
        return (F.when(p % 4 == 0, best(v, 0, F.lit(n_ops)))
                .when(p % 4 == 3, best(v, OPERATION_TOKENS.index(")"), F.lit(1)))
                .otherwise(best(v, n_ops, F.size(v))))

    rows = scores.withColumn("_p", F.transform("logits", pick))
    eof = F.array_position(F.transform("_p", lambda p: p["k"]), F.lit(OPERATION_TOKENS.index("EOF")))
    rows = rows.withColumn("_p", F.when(eof > 0, F.slice("_p", 1, eof.cast("int"))).otherwise(F.col("_p")))
    extra = [c for c in scores.columns if c not in ("id", "logits", "options")]
    return rows.select(
        "id", F.transform("_p", lambda p: F.get("options", p["k"])).alias("tokens"),
        F.aggregate("_p", F.lit(0.0), lambda a, p: a + p["nll"]).alias("neg_log_prob"), *extra)


def decode_targets(scores: DataFrame, by_position: bool = False) -> DataFrame:
    """``decode_options`` for ids as encoded here: the reserved tokens, then ``operands`` by input word."""
    options = F.concat(F.array(*[F.lit(t) for t in RESERVED]), F.col("operands"))
    return decode_options(scores.withColumn("options", options).drop("operands"), by_position)


def token_loss(scores: DataFrame, max_len: int = MAX_PROGRAM) -> DataFrame:
    """Mean cross-entropy per program token of each run, padding left out.

    ``scores``: run_id, logits (positions x options), target_ids and program_mask by
    position.  Positions beyond ``max_len`` don't count; every token weighs the same.
    """
    first = [F.slice(c, 1, max_len) for c in ("logits", "target_ids", "program_mask")]
    rows = scores.select("run_id", masked_cross_entropy(*first).alias("l"))
    return rows.groupBy("run_id").agg(F.sum("l.n").cast("long").alias("n_tokens"), F.try_divide(F.sum("l.loss"), F.sum("l.n")).alias("mean_loss"))

"""Word vocabularies, token ids and embedding tables.

Words are looked up by a join, so a vocabulary can have any size.  Only the distinct
words of each task's rows take part in it: a word in every sentence reaches the
vocabulary once per task, and its id comes back to the task once for all its places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import ASCII_PUNCT
from ledgerline.sources.writers import in_small_tasks, small_tasks, write_and_reload

PAD_ID, UNK_ID = 0, 1

# rows that a task takes apart into their words at a time
TASK_ROWS = 10_000


def simple_words(sentence: Column) -> Column:
    """Lower-cased, ASCII punctuation but apostrophes, tab and LF deleted, split at spaces, empty pieces dropped."""
    s = F.translate(F.lower(sentence), ASCII_PUNCT.replace("'", "") + "\t\n", "")
    return F.filter(F.split(s, " "), lambda w: w != "")


def fit_vocabulary(sentences: DataFrame, key: str, text: str, max_id: int = 1999) -> DataFrame:
    """Words ranked by count (ties by first occurrence) with ids from 2 up to ``max_id``."""
    words = sentences.select(key, F.posexplode(simple_words(F.col(text))).alias("pos", "token"))
    counts = words.groupBy("token").agg(
        F.count(F.lit(1)).alias("count"), F.min(F.struct(F.col(key), F.col("pos"))).alias("_first")
    )
    n_keep = max_id - UNK_ID
    top = counts.orderBy(F.col("count").desc(), F.col("_first")).limit(n_keep)
    # at most max_id - 1 rows remain, so a single ordered window is bounded
    w = Window.orderBy(F.col("count").desc(), F.col("_first"))
    return top.select("token", (F.row_number().over(w) + UNK_ID).cast("int").alias("token_id"), "count")


def encode_words(rows: DataFrame, key: str, words: str, vocabulary: DataFrame, unknown: int = UNK_ID, n_rows: int | None = None) -> DataFrame:
    """Add ``ids``, the vocabulary's ``token_id`` of each of the array's words in their order.

    Nulls and words that the vocabulary lacks get ``unknown``.  Of a token listed
    twice the first id counts.  ``key`` is unique.  The result comes in small tasks
    by ``key``; pass ``n_rows``, the number of rows, if it is known.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    numbered = rows.withColumn("_task", F.pmod(F.xxhash64(key), F.lit(small_tasks(rows, n_rows, TASK_ROWS))).cast("int"))
    dealt = in_small_tasks(numbered, "_task", n_rows, TASK_ROWS, numbered=True)
    listed = vocabulary.select(F.col("token").alias("_word"), "token_id")
    known = numbered.select("_task", F.explode(words).alias("_word")).distinct().join(listed, "_word")
    known = in_small_tasks(known, "_task", n_rows, TASK_ROWS, numbered=True).groupBy("_task", "_word").agg(F.min("token_id").alias("_id"))
    # rows are taken apart and put together again within their task
    places = dealt.select("_task", key, F.posexplode(words).alias("_place", "_word"))
    found = places.join(known, ["_task", "_word"], "left").groupBy("_task", key).agg(
        F.array_sort(F.collect_list(F.struct("_place", F.coalesce("_id", F.lit(unknown)).cast("int").alias("id")))).alias("_found"))
    ids = F.coalesce(F.transform("_found", lambda f: f["id"]), F.array().cast("array<int>"))
    return dealt.join(found, ["_task", key], "left").select(*rows.columns, ids.alias("ids"))


def word_list(words: DataFrame, first_id: int = 0) -> DataFrame:
    """Distinct non-null words of a column ``token`` in code-point order, numbered from ``first_id``.

    Words are sorted by range, so each task numbers its own part and adds the sizes of
    those before.
    """
    parts = words.filter("token is not null").distinct().repartitionByRange("token").sortWithinPartitions("token")
    # ranges are drawn anew when a plan runs again, so the numbered parts are stored
    parts = write_and_reload(parts.select("token", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "word_list")
    sizes = parts.groupBy("part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return parts.join(sizes.select("part", "first", earlier.alias("before")), "part").select(
        "token", (F.col("before") + F.col("place") - F.col("first") + first_id).cast("int").alias("token_id"))


def read_vocabulary(spark, path: str, vectors: bool = False) -> DataFrame:
    """A one-per-line token list, or word2vec-style text (token then floats), as a token table.

    Line order gives the id (from 0).  Lines are numbered without a global
    sort: per-partition line counts give each partition its offset, and the
    rows keep the order in which the text reader produced them.
    """
    lines = spark.read.text(path).select(
        F.col("value"), F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")
    )
    counts = lines.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    counts = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = lines.join(F.broadcast(counts), "_p").select(
        "value", (F.col("_off") + F.col("_m") - F.col("_m0")).cast("int").alias("token_id")
    )
    if not vectors:
        return numbered.select(F.col("value").alias("token"), "token_id")
    parts = F.split(F.regexp_replace("value", r"\s+$", ""), " ")
    return numbered.select(
        F.get(parts, 0).alias("token"), "token_id",
        F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda x: x.cast("float")).alias("vector"),
    )


def embedding_rows(vectors: DataFrame, mode: str = "word") -> DataFrame:
    """Embedding table from (token, token_id, vector).

    word: id 0 is a zero vector, id 1 the mean of all vectors, words from 2.
    subword: id 0 is zero, words from 1.
    """
    dim = F.size(F.first("vector"))
    stats = vectors.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(F.avg("x").alias("m"))
    mean = stats.agg(F.array_sort(F.collect_list(F.struct("d", "m"))).alias("s")).select(
        F.transform("s", lambda e: e["m"].cast("float")).alias("vector")
    )
    width = vectors.agg(dim.alias("dim"))
    zero = width.select(F.lit(PAD_ID).alias("token_id"), F.lit("<pad>").alias("token"),
                        F.array_repeat(F.lit(0.0).cast("float"), F.col("dim")).alias("vector"))
    shift = 2 if mode == "word" else 1
    words = vectors.select((F.col("token_id") + shift).cast("int").alias("token_id"), "token", "vector")
    out = zero.unionByName(words)
    if mode == "word":
        out = out.unionByName(mean.select(F.lit(UNK_ID).alias("token_id"), F.lit("<unk>").alias("token"), "vector"))
    return out

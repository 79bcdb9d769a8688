"""Spelling variants: words that differ by one letter, found by walking a trie with joins.

The trie is a distributed table of nodes with their edges.  A state says which word is
looked for, how far it has come, at which node, and whether its one edit is spent.
Each round joins all states with the nodes they stand at and moves them one letter on;
an edge with a single word below it ends the walk, because what is left can be compared
at once.  So rounds are needed only as deep as different words share their beginnings.

Every word is in the trie twice, forwards and backwards, and its states start behind the
first half of its letters.  One of the two halves of near words is equal, so one of both
walks finds them, and no state stands at the crowded nodes near the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.writers import write_and_reload

RUN = r"[A-Za-zÀ-ÿ]+"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FORWARDS, BACKWARDS = ">", "<"
STATE = ["word", "node", "rest", "spent"]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, LETTERS, LETTERS.lower()))


def count_words(texts: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters that are long and frequent enough; nulls have none."""
    runs = texts.select(F.explode(F.regexp_extract_all(text, F.lit(RUN), 0)).alias("run"))
    words = runs.filter(F.char_length("run") >= least_letters).select(lower_ascii(F.col("run")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def paths(words: DataFrame) -> DataFrame:
    """Each word spelled in both directions, with the length of the part that a near word has to share."""
    both = F.array(F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(BACKWARDS), F.reverse("word")))
    return words.select("word", F.explode(both).alias("path"), (F.floor(F.char_length("word") / 2) + 1).cast("int").alias("half"))


def trie_nodes(spelled: DataFrame, least_half: int) -> DataFrame:
    """Nodes with two or more words below: ``node`` (the letters so far) and its ``edges``.

    An edge has its letter, empty where a word ends, the number ``n`` of words below and
    one of them.  A node has at most one edge for each letter.
    """
    depth = F.explode(F.sequence(F.lit(least_half), F.char_length("path"))).alias("depth")
    steps = spelled.select("path", depth).select(
        F.expr("left(path, depth)").alias("node"), F.expr("substring(path, depth + 1, 1)").alias("letter"), "path")
    edges = steps.groupBy("node", "letter").agg(F.count("*").alias("n"), F.min("path").alias("path"))
    nodes = edges.groupBy("node").agg(F.sum("n").alias("below"), F.collect_list(F.struct("letter", "n", "path")).alias("edges"))
    return nodes.filter("below > 1").select("node", "edges")


def walk(states: DataFrame, nodes: DataFrame) -> DataFrame:
    """Moves all states one letter on: rows with ``near`` are words found, the others the next states."""
    following = F.substring("rest", 1, 1)
    useful = F.filter("edges", lambda e: ~F.col("spent") | (e["letter"] == following))
    at = states.join(nodes, "node").select(*STATE, F.explode(useful).alias("edge"))
    tail = F.expr("substring(edge.path, char_length(node) + 1)")
    found = F.when(F.col("spent"), tail == F.col("rest")).otherwise(F.levenshtein("rest", tail, 1) == 1)

    def state(rest: Column, spent: Column, near: Column = F.lit(None)) -> Column:
        return F.struct(F.concat("node", "edge.letter").alias("node"), rest.alias("rest"), spent.alias("spent"), near.cast("string").alias("near"))

    rest, same, spare = F.expr("substring(rest, 2)"), F.col("edge.letter") == following, ~F.col("spent")
    last = F.col("edge.n") == 1
    moves = F.array_compact(F.array(
        F.when(last & found, state(F.lit(""), F.lit(True), F.col("edge.path"))),
        F.when(~last & same, state(rest, F.col("spent"))),
        F.when(~last & spare & ~same & (F.col("rest") != ""), state(rest, F.lit(True))),  # another letter
        F.when(~last & spare, state(F.col("rest"), F.lit(True)))))  # one letter more
    return at.select("word", F.explode(moves).alias("to")).select("word", "to.*")


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` that differ by one inserted, deleted or replaced letter."""
    spelled = paths(words)
    least = words.agg(F.min(F.floor(F.char_length("word") / 2) + 1)).first()[0]
    if least is None:
        return words.select("word", F.col("word").alias("near"))
    nodes = write_and_reload(trie_nodes(spelled, int(least)), "trie_nodes")
    states = spelled.select("word", F.expr("left(path, half)").alias("node"), F.expr("substring(path, half + 1)").alias("rest"),
                            F.lit(False).alias("spent"))
    found = None
    while found is None or not states.isEmpty():
        moved = write_and_reload(walk(states, nodes), "trie_states")
        states, hits = moved.filter("near is null").select(*STATE), moved.filter("near is not null").select("word", "near")
        found = hits if found is None else found.union(hits)
    letters = F.expr("substring(near, 2)")
    near = F.when(F.col("near").startswith(FORWARDS), letters).otherwise(F.reverse(letters))
    pair = found.select("word", near.alias("near"))
    return pair.union(pair.select("near", "word")).distinct()


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``, where following ``form`` ends after at most ``longest`` steps."""
    roots = write_and_reload(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    for _ in range(max(0, longest - 1).bit_length()):  # each round doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = write_and_reload(roots, "spelling_roots")
    return roots


def group_spellings(texts: DataFrame, text: str = "text", times: int = 5, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Each frequent word with its usual ``form`` and the ``root`` that forms lead to.

    Words are runs of Latin letters, A-Z lower-cased, with at least ``least_letters``
    letters and ``least_count`` occurrences ``n``.  The form is the near word with the
    most occurrences ``form_n`` (the first in code-point order of several), provided that
    it has ``times`` as many; ``n_near`` counts the near words.  A word without a form is its own root.

    Null and empty texts have no words and an empty table gives no rows.  Repeated rows
    count each time.  Other columns are ignored.
    """
    words = write_and_reload(count_words(texts, text, least_letters, least_count), "spelled_words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    rows = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n"))
    rows = write_and_reload(rows, "spelling_forms")
    most, longest = rows.agg(F.max("n")).first()[0] or 0, 0
    while most >= least_count * times:  # every form is so many times as frequent as the word before
        most, longest = most // times, longest + 1
    roots = last_forms(rows.filter("form is not null"), longest)
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""How far sources of one language differ in their words, from an index built in a single pass.

Tasks index their documents in memory: how often a term occurs in each group, and in how
many documents.  When the index has reached its size it is written out as a run, sorted
by term and cut into hash shards.  Each shard merges its runs through a heap into the
frequencies of the whole corpus.  The distance of two groups is then the one of two
groups without any term, plus what each group's terms add, plus a correction for every
term that both have, summed up as the frequencies stream by.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import LOWER, slices, text_bytes
from ledgerline.sources.writers import write_and_reload

LETTER = ((LOWER >= 97) & (LOWER <= 122)) | (LOWER >= 128)
"""Terms are runs of ASCII letters and all characters beyond ASCII."""

HELD = 400_000
"""Postings that a task holds before it writes a run."""

CHUNK = 1024
"""Terms of a run that are sent and merged together."""

KEY, COUNTS = ["term", "lang", "source"], ["n", "docs"]
RUN = ("shard int, first string, terms array<string>, met array<long>, size array<int>, "
       "langs array<string>, sources array<string>, name array<int>, n array<long>, docs array<long>")
"""A chunk of a run: its terms with their documents and number of postings, its groups, and the postings."""

RUN_COLUMNS = [c.split()[0] for c in RUN.split(", ")]
WHOLE = 1_000_000_000


def index_batch(batch: pa.RecordBatch) -> pa.Table:
    """Postings of one batch: term, lang, source, occurrences and documents."""
    data, offsets = text_bytes(batch.column("text"))
    inside = LETTER[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    start = np.flatnonzero(first)
    edges = np.append((np.cumsum(inside) - 1)[start], inside.sum()).astype(np.int32)
    letters = pa.py_buffer(LOWER[data[inside]])
    terms = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(edges), letters]).dictionary_encode()
    group = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
    lang, source = (g.indices.to_numpy() for g in group)
    sources = max(1, len(group[1].dictionary))
    kinds = max(1, len(terms.dictionary))
    doc = np.repeat(np.arange(batch.num_rows), np.diff(np.searchsorted(start, offsets)))
    met, times = np.unique(doc * kinds + terms.indices.to_numpy(), return_counts=True)
    doc, term = met // kinds, met % kinds
    posting, place = np.unique((term * (len(group[0].dictionary) + 1) + lang[doc]) * sources + source[doc], return_inverse=True)
    rest = posting // sources
    return pa.table({
        "term": terms.dictionary.take(pa.array(rest // (len(group[0].dictionary) + 1))),
        "lang": group[0].dictionary.take(pa.array(rest % (len(group[0].dictionary) + 1))),
        "source": group[1].dictionary.take(pa.array(posting % sources)),
        "n": pa.array(np.bincount(place, times, len(posting)).astype(np.int64)),
        "docs": pa.array(np.bincount(place, minlength=len(posting)).astype(np.int64))})


def merged_postings(held: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(held).group_by(KEY).aggregate([(c, "sum") for c in COUNTS])
    return summed.select([*KEY, *(f"{c}_sum" for c in COUNTS)]).rename_columns([*KEY, *COUNTS])


def sorted_run(postings: pa.Table, shards: int) -> Iterator[pa.RecordBatch]:
    """The chunks of one run, by shard and within it by term; a term's postings stay together."""
    coded = postings.column("term").combine_chunks().dictionary_encode()
    shard = np.array([zlib.crc32(t.encode()) % shards for t in coded.dictionary.to_pylist()], np.int32)
    postings = postings.append_column("shard", pa.array(shard[coded.indices.to_numpy()]))
    postings = postings.sort_by([("shard", "ascending"), ("term", "ascending")]).combine_chunks()
    coded, shard = postings.column("term").combine_chunks().dictionary_encode(), postings.column("shard").to_numpy()
    first = np.flatnonzero(np.diff(coded.indices.to_numpy(), prepend=-1))  # of each term
    edge = np.flatnonzero(np.diff(shard[first], prepend=-1))
    start = np.concatenate([np.arange(a, b, CHUNK) for a, b in zip(edge, np.append(edge[1:], len(first)))])
    met = np.add.reduceat(postings.column("docs").to_numpy(), first)
    size = np.diff(first, append=len(shard)).astype(np.int32)
    lang, source = (postings.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
    name = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    for a, b in zip(start, np.append(start[1:], len(first))):
        own = slice(first[a], first[a] + size[a:b].sum())
        names, place = np.unique(name[own], return_inverse=True)
        terms = coded.dictionary.take(coded.indices.take(pa.array(first[a:b])))
        lists = [terms, pa.array(met[a:b]), pa.array(size[a:b]), lang.dictionary.take(pa.array(names // len(source.dictionary))),
                 source.dictionary.take(pa.array(names % len(source.dictionary))), pa.array(place.astype(np.int32)),
                 *(pa.array(postings.column(c).to_numpy()[own]) for c in COUNTS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard[first[a : a + 1]]), terms[:1], *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)],
            names=RUN_COLUMNS)


def merge_runs(chunks: Iterable[tuple]) -> Iterator[tuple]:
    """Postings of all chunks in one order; chunks come by their first term and are opened when it is due."""
    heap: list = []

    def least() -> tuple:
        posting, number, rest = heap[0]
        following = next(rest, None)
        if following is None:
            heapq.heappop(heap)
        else:
            heapq.heapreplace(heap, (following, number, rest))
        return posting

    for number, (first, postings) in enumerate(chunks):
        while heap and heap[0][0][0] < first:
            yield least()
        heapq.heappush(heap, (next(postings), number, postings))
    while heap:
        yield least()


def term_frequencies(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``term`` and per source its ``counts``, for terms in enough documents of the language."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = 8 * partitions  # several for each partition even out

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text"):
            held.append(index_batch(batch))
            size += held[-1].num_rows
            if size > HELD:
                held = [merged_postings(held)]
                size = held[0].num_rows
                if size > HELD // 2:
                    yield from sorted_run(held[0], shards)
                    held, size = [], 0
        if size:
            yield from sorted_run(merged_postings(held), shards)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, int] = {}
        names: list[tuple] = []  # the groups by number

        def rows() -> Iterator[tuple]:
            for number, row in enumerate(batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
                lists = {c: row.column(c).flatten() for c in RUN_COLUMNS[2:]}
                own = [groups.setdefault(g, len(groups)) for g in zip(lists["langs"].to_pylist(), lists["sources"].to_pylist())]
                names.extend(list(groups)[len(names) :])
                ends = np.concatenate([[0], np.cumsum(lists["size"].to_numpy())])
                values = np.array([np.array(own)[lists["name"].to_numpy()], *(lists[c].to_numpy() for c in COUNTS)])
                postings = zip(lists["terms"].to_pylist(), lists["met"].to_pylist(), range(len(ends)), repeat(number), repeat((ends, values)))
                yield row.column("shard")[0].as_py(), row.column("first")[0].as_py(), postings

        found: list = []
        for _, chunks in groupby(rows(), lambda r: r[0]):
            for term, postings in groupby(merge_runs(c[1:] for c in chunks), lambda p: p[0]):
                postings = list(postings)
                if sum(p[1] for p in postings) < least_docs:
                    continue
                group, n, docs_with = np.concatenate([v[:, ends[k] : ends[k + 1]] for _, _, k, _, (ends, v) in postings], axis=1)
                order = np.argsort(group, kind="stable")
                at = np.flatnonzero(np.diff(group[order], prepend=-1))
                langs: dict = {}
                for g, total, in_docs in zip(group[order][at].tolist(), *(np.add.reduceat(x[order], at).tolist() for x in (n, docs_with))):
                    langs.setdefault(names[g][0], []).append((in_docs, {"source": names[g][1], "n": total}))
                found += [{"lang": lang, "term": term, "counts": [c for _, c in counts]}
                          for lang, counts in langs.items() if sum(d for d, _ in counts) >= least_docs]
                if len(found) >= CHUNK:
                    yield pa.RecordBatch.from_pylist(found, kind)
                    found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, kind)

    kind = pa.schema([("lang", pa.string()), ("term", pa.string()),
                      ("counts", pa.list_(pa.struct([("source", pa.string()), ("n", pa.int64())])))])
    runs = docs.mapInArrow(index, RUN).repartition(partitions, "shard").sortWithinPartitions("shard", "first")
    return runs.mapInArrow(merge, "lang string, term string, counts array<struct<source: string, n: long>>")


def share(n: str, total: str, terms: str) -> Column:
    """1 + the billionths that a smoothed count has of its group, exact also where 64 bits don't hold the product."""
    whole = f"{total} + 2 * {terms}"
    return F.expr(f"1 + if({n} < 9000000000, {WHOLE} * ({n} + 2) div ({whole}), "
                  f"cast({WHOLE} as decimal(10)) * cast({n} + 2 as decimal(20)) div ({whole}))")


def apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def source_divergence(docs: DataFrame, text: str = "text", least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part 'pair' has all
    other sources of the language, part 'term' the ``top_terms`` terms that are more frequent
    in the source than in the language.  Terms are runs of letters and characters beyond
    ASCII, A-Z lower-cased, found in at least ``least_docs`` documents of the language.
    Frequencies p and q are billionths after adding 2 to every count, and a term's
    distance is (p - q)^2 / (p + q), rounded down.

    Null and empty texts, languages and sources count as ''.  Repeated rows count each
    time, an empty table gives no rows, and other columns are ignored.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), ("lang", "lang"), ("source", "source"))))
    found = write_and_reload(term_frequencies(rows, least_docs), "term_frequencies")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c["n"])
    langs = found.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(total).alias("lang_total"))
    counts = found.select("lang", "term", total.alias("lang_n"), F.explode("counts").alias("c")).select("lang", "term", "lang_n", "c.*")
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    # p of a term that the group lacks; without terms there is nothing to sum up
    groups = groups.withColumn("none", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(1))
    groups = write_and_reload(groups, "source_sizes")

    terms = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share("n", "total", "terms").alias("p"),
        share("lang_n", "lang_total", "terms").alias("q"))
    terms = terms.filter("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr(apart("p", "q")).alias("value"))

    one = groups.select("lang", *(F.col(c).alias(f"{c}_a") for c in ("source", "total", "none")), "terms")
    two = groups.select("lang", *(F.col(c).alias(f"{c}_b") for c in ("source", "total", "none")))
    # what a group's terms add does not depend on the term, so equal counts are taken together
    alike = counts.groupBy("lang", F.col("source").alias("source_a"), F.col("n").alias("n_a")).agg(F.count("*").alias("times"))
    added = alike.join(one, ["lang", "source_a"]).withColumn("p", share("n_a", "total_a", "terms")).join(two, "lang").filter("source_a <> source_b")
    added = added.select("lang", F.least("source_a", "source_b").alias("source_a"), F.greatest("source_a", "source_b").alias("source_b"),
                         F.expr(f"times * ({apart('p', 'none_b')} - {apart('none_a', 'none_b')})").alias("value"))
    both = found.select("lang", "counts", F.explode("counts").alias("a"))
    both = both.select("lang", "a", F.explode(F.filter("counts", lambda b: b["source"] > F.col("a.source"))).alias("b"))
    both = both.select("lang", *(F.col(f"{x}.{c}").alias(f"{c}_{x}") for x in "ab" for c in ("source", "n")))
    both = both.join(one, ["lang", "source_a"]).join(two, ["lang", "source_b"])
    both = both.withColumn("p", share("n_a", "total_a", "terms")).withColumn("q", share("n_b", "total_b", "terms"))
    correction = f"{apart('p', 'q')} - {apart('p', 'none_b')} - {apart('none_a', 'q')} + {apart('none_a', 'none_b')}"
    both = both.select("lang", "source_a", "source_b", F.expr(correction).alias("value"))
    base = one.join(two, "lang").filter("source_a < source_b").select(
        "lang", "source_a", "source_b", F.expr(f"terms * {apart('none_a', 'none_b')}").alias("value"))
    pairs = base.union(added.groupBy("lang", "source_a", "source_b").agg(F.sum("value"))).union(
        both.groupBy("lang", "source_a", "source_b").agg(F.sum("value")))
    pairs = pairs.groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))
    ends = F.explode(F.array(F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item")),
                             F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item")))).alias("end")
    pairs = pairs.select("lang", ends, "value").select("lang", "end.source", F.lit("pair").alias("part"), "end.item", "value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).union(terms.withColumn("rank", place).filter(F.col("rank") <= top_terms))

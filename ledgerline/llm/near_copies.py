"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles.  A document's sketch is its ``RETAINED``
smallest hashes.  Inverted lists over runs of neighbouring sketch values bring
together documents that may be similar: of two texts at or above the similarity
sought, nearly all share such a run, while texts that only share a passage rarely
do.  Within a list, sketches estimate the similarity over the union of two
sketches; full shingle sets confirm every link.

Documents with equal shingle sets are one class from the start, so exact copies
cost nothing further.  Within a list, a document that is clearly similar to a
leader is linked to it and leads no comparisons of its own.  That keeps the
number of links in proportion to the documents, however large a group is.
Followers of different leaders may still be similar, so further passes compare the
members of a list that no confirmed links join, until a pass finds no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.words import SPACED, find_words, other_columns, run_hashes, slices, text_bytes
from ledgerline.sources.writers import write_and_reload

RETAINED, LISTED = 192, 40
"""A sketch holds the upper halves of so many of the smallest hashes; the first ones are kept whole for the inverted lists."""

LONGEST_RUN = 4
"""Inverted lists stand for runs of at most so many neighbouring sketch values."""

MARGIN = 3.0
"""Standard errors by which an estimate may be wrong: nearer to the similarity sought, full sets decide."""

END = np.uint32(0xFFFFFFFF)
MAX_SHARED_IDS = 5_000_000

BLOCK = 20_000
"""Longer inverted lists are cut into blocks of about so many members; each pair of blocks is compared in a task's memory."""


def run_lengths(similarity: float) -> list[tuple[int, int, int | None]]:
    """Lengths of the runs to list, each with the least and the largest size of the sets that it is for.

    If d values of a union of u are not shared, the others form at most d + 1 runs, so
    the longest has (u - d) / (d + 1) values or more.  Sets are listed by every length
    that a union they may belong to needs.
    """
    percent, far = round(similarity * 100), 1000
    apart = [u * (100 - percent) // 100 for u in range(far)]
    sure = [-(-(u - d) // (d + 1)) for u, d in enumerate(apart)]
    smallest = next((u for u, d in enumerate(apart) if d), far)  # smaller unions are of equal sets
    found, above = [], None
    for length in range(min(LONGEST_RUN, sure[-1]), 0, -1):
        start = max(smallest, 1 + max(u for u in range(far) if sure[u] < length))
        if above is None or start < above:
            found.append((length, -(-start * percent // 100), above and above - 1))
            above = start
    return found


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    _, _, hashes, offsets = find_words(*text_bytes(column), SPACED)
    runs = run_hashes(hashes, words)
    for first, last in zip(offsets[:-1], offsets[1:]):
        if last - first >= words:
            yield np.unique(runs[first : last - words + 1])
        else:  # a shorter text is one shingle, one without words has none
            yield run_hashes(hashes[first:last], last - first) if last > first else runs[:0]


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets."""
    return run_hashes(np.array([x for s in sets for x in (s.sum(), np.bitwise_xor.reduce(s), len(s))], np.uint64), 3)[::3]


def sketch_documents(docs: DataFrame, words: int, text: str) -> DataFrame:
    """Set id, set size and sketch of each row."""
    def packed(lists: list[np.ndarray]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, lists)]).astype(np.int32)), pa.array(np.concatenate(lists)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), words))
            first = [s[:LISTED].view(np.int64) for s in sets]
            upper = [(s[:RETAINED] >> np.uint64(33)).astype(np.int32) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(set_ids(sets).view(np.int64)), pa.array([len(s) for s in sets], pa.int64()),
                 packed(first), packed(upper)],
                names=["doc_id", "set_id", "n_shingles", "first", "sketch"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(
        sketch, f"doc_id {kind}, set_id long, n_shingles long, first array<long>, sketch array<int>")


def estimate(one: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of a sketch to others over the part of each union that both know, and the size of that part.

    Rows are padded with the largest value.
    """
    known = np.minimum(many[:, -1], one[-1])
    place = np.minimum(np.searchsorted(one, many), len(one) - 1)
    inside = (many <= known[:, None]) & (many < END)
    shared = ((one[place] == many) & inside).sum(axis=1)
    total = inside.sum(axis=1) + np.searchsorted(one[one < END], known, "right") - shared
    total = np.maximum(total, 1)
    return shared / total, total


def first_run(one: np.ndarray, many: np.ndarray, length: int) -> np.ndarray:
    """Where in each of ``many`` sketches the first run of ``length`` values stands that ``one`` has as well."""
    one, many = one[:LISTED], many[:, :LISTED]
    place = np.minimum(np.searchsorted(one, many), len(one) - 1)
    same = (one[place] == many) & (many < END)
    run = same[:, : LISTED - length + 1].copy()
    for k in range(1, length):
        run &= same[:, k : LISTED - length + 1 + k] & (place[:, k : LISTED - length + 1 + k] - place[:, : LISTED - length + 1] == k)
    return run.argmax(axis=1)


def judge(size: int, sizes: np.ndarray, sketch: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """Estimated similarities of a set to others, and which of them are clearly or possibly high enough."""
    like, known = estimate(sketch, sketches)
    unknown = np.maximum(1 - known * (1 + like) / (size + sizes), 0)
    margin = MARGIN * np.sqrt(similarity * (1 - similarity) * unknown / known) + 1e-3
    return like, like >= similarity + margin, like >= similarity - margin


def compare_list(
    ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, at_run: np.ndarray, length: int, similarity: float
) -> Iterator[tuple]:
    """Pairs of one inverted list that may be similar, its members leading in turn.

    ``at_run`` tells where the list's run of ``length`` values stands in each sketch.
    """
    if len(ids) > 8:  # those whose values are the most common come first: others are copies of them
        _, place, count = np.unique(sketches, return_inverse=True, return_counts=True)
        order = np.argsort(-count[place.reshape(sketches.shape)].sum(axis=1), kind="stable")
        ids, sizes, sketches, at_run = ids[order], sizes[order], sketches[order], at_run[order]
    leader, own = np.full(len(ids), -1), np.arange(len(ids))
    for i in own:
        if leader[i] >= 0:
            continue
        leader[i] = i
        near = np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i])
        near[: i + 1] &= leader[: i + 1] != own[: i + 1]  # earlier leaders have met this one
        at = np.flatnonzero(near)
        like, clear, possible = judge(sizes[i], sizes[at], sketches[i], sketches[at], similarity)
        for group in np.unique(leader[at[possible]]):
            some = np.flatnonzero(possible & (leader[at] == group))
            if group >= 0 and clear[some].any():  # one clear link ties it to all that another one leads
                some = some[[np.argmax(like[some])]]
            elif len(ids) > 2:  # of the lists that a doubtful pair shares, the first one reports it
                some = some[first_run(sketches[i], sketches[at[some]], length) == at_run[at[some]]]
            for j in at[some]:
                yield ids[i], ids[j]
        leader[at[clear & (leader[at] < 0)]] = i


def compare_apart(
    ids: np.ndarray, roots: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, at_run: np.ndarray, length: int, similarity: float
) -> Iterator[tuple]:
    """Pairs of one inverted list that may be similar and have different ``roots``: one pair for each two that a clear one joins."""
    order = np.argsort(sizes, kind="stable")
    ids, roots, sizes, sketches, at_run = ids[order], roots[order], sizes[order], sketches[order], at_run[order]
    ends = np.searchsorted(sizes, sizes / similarity, "right")
    for i, end in enumerate(ends):
        at = i + 1 + np.flatnonzero(roots[i + 1 : end] != roots[i])
        if not len(at):
            continue
        like, clear, possible = judge(sizes[i], sizes[at], sketches[i], sketches[at], similarity)
        for root in np.unique(roots[at[possible]]):
            some = np.flatnonzero(possible & (roots[at] == root))
            if clear[some].any():
                some = some[[np.argmax(like[some])]]
                roots[roots == root] = roots[i]
            else:
                some = some[first_run(sketches[i], sketches[at[some]], length) == at_run[at[some]]]
            for j in at[some]:
                yield ids[i], ids[j]


def with_roots(sets: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``sets`` with the ``root`` of each one, which is the set itself where links lead nowhere."""
    if roots is None:
        return sets.withColumn("root", F.col("set_id"))
    return sets.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))


def candidate_pairs(classes: DataFrame, similarity: float, roots: DataFrame | None = None) -> DataFrame:
    """Distinct pairs (a, b) of set ids that share an inverted list, look similar by their sketches and have different roots.

    Without ``roots``, members of a list lead in turn; with them, all of different roots are compared.
    """
    def runs(length: int) -> F.Column:
        return F.transform(F.sequence(F.lit(1), F.size("first") - length + 1), lambda i: F.struct(
            F.xxhash64(F.slice("first", i, length)).alias("key"), (i - 1).alias("at_run"), F.lit(length).alias("length")))

    none = F.array().cast("array<struct<key: bigint, at_run: int, length: int>>")
    size = F.col("n_shingles")
    keys = F.concat(*[
        F.when((size >= max(least, length)) & (F.lit(True) if most is None else size <= most), runs(length)).otherwise(none)
        for length, least, most in run_lengths(similarity)])
    listed = with_roots(classes.select("set_id", "n_shingles", "first"), roots).select("set_id", "root", F.explode(keys).alias("run")).select("set_id", "root", "run.*")
    shared = listed.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
    shared = shared.filter("least <> most").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    pairs_of_blocks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.when(
        F.col("blocks") == 1, F.col("key")).otherwise(F.xxhash64("key", F.least(own, other), F.greatest(own, other))))
    # only members of lists that hold several roots get their sketch sent along with the key
    member = listed.join(shared, "key").select("set_id", "root", "at_run", "length", F.explode(pairs_of_blocks).alias("key"))
    member = member.join(classes.select("set_id", "n_shingles", "sketch"), "set_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            key = table.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last list may go on
            rest = table.slice(cut)
            if cut:
                yield from pairs_of(table.slice(0, cut))
        if rest is not None and rest.num_rows:
            yield from pairs_of(rest)

    def pairs_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, ids, roots, sizes, at, length = (
            table.column(c).to_numpy() for c in ("key", "set_id", "root", "n_shingles", "at_run", "length"))
        lists = table.column("sketch").combine_chunks()
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        width, sketches = np.diff(offsets), np.full((len(ids), RETAINED), END, np.uint32)
        sketches[np.arange(RETAINED) < width[:, None]] = lists.flatten().to_numpy().view(np.uint32)
        edges, found = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]]), []
        for s, e in zip(edges[:-1], edges[1:]):
            rest = sizes[s:e], sketches[s:e], at[s:e], int(length[s]), similarity
            found.extend(compare_apart(ids[s:e], roots[s:e], *rest) if roots is not None else compare_list(ids[s:e], *rest))
        if found:
            found = np.unique(np.sort(np.array(found, np.int64), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], names=["a", "b"])

    ordered = member.repartition("key").sortWithinPartitions("key", "set_id")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def confirm(docs: DataFrame, classes: DataFrame, pairs: DataFrame, similarity: float, words: int, text: str) -> DataFrame:
    """The pairs whose full shingle sets are as similar as asked for."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes.select("set_id", "doc_id"), "set_id")
    needed = write_and_reload(needed, "compared_sets")
    few = needed.count() <= MAX_SHARED_IDS
    texts = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(needed) if few else needed, "doc_id")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), words))
            same = set_ids(sets).view(np.int64) == batch.column("set_id").to_numpy()  # a document id may stand for several texts
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id").filter(pa.array(same)), pa.array([s.tobytes() for s, ok in zip(sets, same) if ok], pa.binary())],
                names=["set_id", "shingles"])

    sets = texts.select("set_id", "text").mapInArrow(full, "set_id long, shingles binary").dropDuplicates(["set_id"])
    sets = write_and_reload(sets, "shingle_sets")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                ok.append(round(similarity * 100) * (len(x) + len(y) - shared) <= 100 * shared)
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def group_near_copies(docs: DataFrame, similarity: float = 0.8, words: int = 5, text: str = "text") -> DataFrame:
    """Each row's ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text
    with fewer than ``words`` words is one shingle.  Two documents are linked if
    they share at least ``similarity`` (in whole hundredths) of the union of their
    shingles.  ``component_id`` is the smallest document id that links lead to and
    ``kept`` marks that document.

    Null and blank texts have no shingles and are linked with nothing, repeated
    rows and texts belong together, and a null id never represents others while
    there is another.  Other columns are ignored.
    """
    sketched = write_and_reload(sketch_documents(docs, words, text), "sketches")
    classes = sketched.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "first", "sketch")])
    classes = write_and_reload(classes, "shingle_classes")
    compared = write_and_reload(candidate_pairs(classes, similarity), "similar_pairs")
    # a set in none of the pairs led in all its lists, so it has met their members: further passes do without it
    met = write_and_reload(compared.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "met_sets")
    met = F.broadcast(met) if met.count() <= MAX_SHARED_IDS else met
    apart = write_and_reload(classes.join(met, "set_id", "left_semi"), "met_classes")
    pairs, links, roots = compared, None, None
    while True:
        found = write_and_reload(confirm(docs, classes, pairs, similarity, words, text), "near_copy_links")
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        roots = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
        pairs = candidate_pairs(apart, similarity, roots).join(compared, ["a", "b"], "left_anti")
        pairs = write_and_reload(pairs, "similar_pairs")
        compared = compared.union(pairs)
    linked = with_roots(classes.select("set_id", "doc_id"), roots)
    least = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = write_and_reload(linked.join(least, "root").select("set_id", "component_id"), "near_copy_classes")
    few = named.count() <= MAX_SHARED_IDS
    out = sketched.select("doc_id", "n_shingles", "set_id").join(F.broadcast(named) if few else named, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept"))

"""Token ids in flat binary files that trainers can memory-map.

A folder holds three files per part: ``<part>.ids`` with all token ids as
little-endian unsigned integers (16 bits where the vocabulary allows, else 32),
``<part>.offsets`` with the n + 1 signed
64-bit places at which the part's n documents start and end, and
``<part>.docs`` with their 64-bit document ids.  The Parquet table ``parts``
lists the files in order with ``base``, the number of ids in all parts before,
so a document starts at ``base + offset`` of the whole sequence.

Every task attempt writes under a new name and only the files of successful
attempts are listed, so lost executors and repeated tasks leave no trace in the
result.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import SPACED, byte_flags, slices, text_bytes

NO_ID = -(1 << 63)
ENTRY = 200
"""Bytes that a kept piece takes beside its letters and ids."""

CLOSING = ~byte_flags([(ord(c), ord(c)) for c in ".,!"])
PARTS = "part int, name string, n_docs long, n_ids long, kind string"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def merged_letters(tokenizer) -> dict[int, str]:
    """What the tokenizer's merges read for each letter of up to two bytes that it keeps in one run with others."""
    out, normal = {}, tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    if tokenizer.pre_tokenizer is None or any(t.content[:1].isalpha() for t in tokenizer.get_added_tokens_decoder().values()):
        return out
    for letter in filter(str.isalpha, map(chr, range(0x800))):
        runs = tokenizer.pre_tokenizer.pre_tokenize_str(normal(f"q{letter}q"))
        if len(runs) == 1 and runs[0][0][0] == runs[0][0][-1] == "q":
            out[ord(letter)] = runs[0][0][1:-1]
    word = "".join(map(chr, out))
    direct = [t.id for t in tokenizer.model.tokenize(word.translate(out))]
    return out if direct == tokenizer.encode(word, add_special_tokens=False).ids else {}


class PieceEncoder:
    """Encodes texts by their distinct white-space separated pieces.

    For tokenizers that drop white space and never join what it separates, the
    ids of a text are those of its pieces in a row.  A closing '.', ',' or '!'
    after a letter or digit is a piece of its own, and a capital that starts a
    word becomes a small letter first if the tokenizer lower-cases.  Ids of
    pieces are kept until they take ``room`` bytes, then only those met again
    before the next ``room`` bytes, so common words are encoded once.
    """

    def __init__(self, tokenizer_json: str, room: int = 24 << 20) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.room, self.held = Tokenizer.from_str(tokenizer_json), room, 0
        self.known: dict[str, bytes] = {}
        self.past: dict[str, bytes] = {}
        self.letters = merged_letters(self.tokenizer)
        self.word = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else "(?!)").fullmatch
        self.lower = all(self.letters.get(c) == chr(c + 32) for c in range(65, 91))
        self.ends_word = np.zeros(0x800, bool)  # characters after which a closing mark stands alone
        self.ends_word[[*range(48, 58), *self.letters]] = True

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pieces, and the n + 1 places at which those of the n texts start and end."""
        data, offsets = text_bytes(texts)
        filled = SPACED[data]
        first = filled.copy()
        first[1:] &= ~filled[:-1]
        begins = offsets[:-1][offsets[:-1] < len(data)]
        first[begins] = filled[begins]
        closing = np.flatnonzero(CLOSING[data] & ~first)
        after = np.minimum(closing + 1, len(data) - 1)
        closing = closing[(after == closing) | first[after] | ~filled[after]]
        before, lead = data[closing - 1].astype(np.int64), data[closing - 2].astype(np.int64)
        two = (before >> 6 == 0b10) & (lead >> 5 == 0b110)
        point = np.where(two, (lead & 31) << 6 | before & 63, np.where(before < 128, before, 0))
        first[closing[self.ends_word[point]]] = True
        letters, starts = data[filled], np.flatnonzero(first[filled])
        if self.lower:  # before an ASCII letter only, as a combining mark could belong to the capital
            capital = starts[:-1][(letters[starts[:-1]] - 65 < 26) & ((letters[starts[:-1] + 1] | 32) - 97 < 26)]
            letters[capital] += 32
        ends = np.append(starts, len(letters)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters))
        return pieces, np.searchsorted(np.flatnonzero(first), offsets)

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of the distinct pieces."""
        runs = list(map(self.known.get, pieces))
        found = {p: self.past.get(p) for p, ids in zip(pieces, runs) if ids is None}
        rest = []
        for p in [p for p, ids in found.items() if ids is None]:
            if self.word(p):  # such words are one input of the merges
                found[p] = array("I", [t.id for t in self.tokenizer.model.tokenize(p.translate(self.letters))]).tobytes()
            else:
                rest.append(p)
        for at in range(0, len(rest), 20_000):
            some = rest[at : at + 20_000]
            coded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            found.update(zip(some, (array("I", e.ids).tobytes() for e in coded)))
        size = sum(map(len, found)) + sum(map(len, found.values())) + ENTRY * len(found)
        if self.held + size > self.room:
            self.past, self.known, self.held = self.known, {}, 0
        self.held += size
        self.known.update(found)
        return [found[p] if ids is None else ids for p, ids in zip(pieces, runs)]

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by ``end_id``, and the number of ids per text."""
        pieces, bounds = self.split(texts)
        coded = pieces.dictionary_encode()
        runs = self.encode(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        flat = np.frombuffer(b"".join(runs), "<u4")
        length = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
        place = coded.indices.to_numpy(zero_copy_only=False)
        size = length[place]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = flat[np.repeat((np.cumsum(length) - length)[place] - total[:-1], size) + np.arange(total[-1])]
        ends = total[bounds[1:]]
        return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    order: Sequence[Column | str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Encode whole texts in ``order`` and write them below ``folder``; returns the list of parts.

    Each text's ids are followed by ``end_id``; null and empty texts consist of
    it alone.  Rows that tie in ``order`` follow the hash of their text.  A null
    document id is stored as the smallest 64-bit integer.  An empty table gives
    an empty list of parts.  Other columns are ignored.
    """
    from tokenizers import Tokenizer

    kind = "<u2" if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 1 << 16 else "<u4"
    # tasks of one Python process see the same object and so share the encoder with its known pieces
    shared = docs.sparkSession.sparkContext.broadcast({"json": tokenizer_json})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        files, root = pafs.FileSystem.from_uri(folder)
        name, encode, out, n_docs, n_ids = f"{part:06d}-{uuid.uuid4().hex}", None, None, 0, 0
        for batch in slices(batches, "text", 2 << 20):  # fewer lookups of common words than in smaller ones
            if out is None:
                encode = shared.value.get("encoder") or shared.value.setdefault("encoder", PieceEncoder(shared.value["json"]))
                out = [files.open_output_stream(f"{root}/{name}.{x}") for x in ("ids", "offsets", "docs")]
                out[1].write(np.zeros(1, "<i8").tobytes())
            ids, counts = encode(batch.column("text"), end_id)
            out[0].write(ids.astype(kind).tobytes())
            out[1].write((n_ids + np.cumsum(counts)).astype("<i8").tobytes())
            out[2].write(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            n_docs, n_ids = n_docs + batch.num_rows, n_ids + len(ids)
        if out is not None:
            for stream in out:
                stream.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "name": [name], "n_docs": [n_docs], "n_ids": [n_ids],
                 "kind": [kind]})

    pafs_root, path = pafs.FileSystem.from_uri(folder)
    pafs_root.create_dir(path, recursive=True)
    ranked = docs.select(
        F.col("doc_id").cast("long"), F.col(text).alias("text"),
        *[(F.col(c) if isinstance(c, str) else c).alias(f"_by{i}") for i, c in enumerate(order)],
        F.xxhash64(text).alias("_tie"))
    by = [*(f"_by{i}" for i in range(len(order))), "_tie"]
    parts = ranked.repartitionByRange(*by).sortWithinPartitions(*by).select("doc_id", "text").mapInArrow(write, PARTS)
    parts.write.parquet(f"{folder}/written")
    # one row per file, so a single task can sum them up
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = docs.sparkSession.read.schema(PARTS).parquet(f"{folder}/written")
    listed.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.schema(f"{PARTS}, base long").parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, batch_ids: int = 1 << 20) -> DataFrame:
    """One row per stored document: its id, start in the whole sequence, number of ids and the ids as bytes."""
    parts = spark.read.schema(f"{PARTS}, base long").parquet(f"{folder}/parts")

    def mapped(files: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
        if isinstance(files, pafs.LocalFileSystem):
            return np.memmap(path, kind, "r")
        with files.open_input_file(path) as f:
            return np.frombuffer(f.read(), kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                ids, offsets, docs = (mapped(files, f"{root}/{part['name']}.{k}", t)
                                      for k, t in (("ids", part["kind"]), ("offsets", "<i8"), ("docs", "<i8")))
                at = 0
                while at < len(docs):
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + batch_ids, "right")) - 1)
                    data, places = ids[offsets[at] : offsets[to]].astype("<u4").tobytes(), (offsets[at : to + 1] - offsets[at]) * 4
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(docs[at:to], mask=docs[at:to] == NO_ID),
                        "start": pa.array(offsets[at:to] + part["base"]),
                        "n_tokens": pa.array(np.diff(offsets[at : to + 1])),
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), to - at, [None, pa.py_buffer(places.astype("<i8")), pa.py_buffer(data)]
                        ).cast(pa.binary())})
                    at = to

    return parts.repartition(max(1, parts.count())).mapInArrow(read, TOKENS)

"""SentencePiece byte-pair encoding in vectorised merge rounds, and decoding.

Texts are cut before each run of spaces, which no piece of the vocabulary reaches
across, and every distinct word of a batch is encoded once.  All words lie in one
flat array of symbols.  In each round the best pair of every word is found by a
segmented minimum over score and place, all these pairs are merged at once, and the
array is compacted.  Words without a pair left leave the array.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import other_columns, slices, text_bytes

SPACE = "▁"
CODE_POINTS = 0x110000
NONE = np.int64(1 << 30)
"""Rank of two symbols that no piece joins."""

LONG = 256
"""Words with more characters, such as texts without spaces, are merged pair by pair from a heap."""

TRIED = ["", "  two  spaces ", "Café €5,\n\tnaïve 你好 \U0001f642 é ﬁ <s>", "a" * 40, " " * 40 + "x"]


class PieceEncoder:
    """Encodes as the library does with a byte-pair model that has byte fallback and changes no characters."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.size = n = self.library.get_piece_size()
        special = {i for i in range(n) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        pieces = {self.library.id_to_piece(i): i for i in range(n) if i not in special}
        self.bytes = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # a character that is no piece is a symbol of its own beyond all pieces
        self.char = np.arange(n, n + CODE_POINTS)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
        scores, ranks = np.unique([-self.library.get_score(i) for i in range(n)], return_inverse=True)
        pairs = sorted(
            (int(self.symbol(p[:k], pieces)) * (n + CODE_POINTS) + int(self.symbol(p[k:], pieces)), int(ranks[i]), i)
            for p, i in pieces.items() for k in range(1, len(p))
            if (k == 1 or p[:k] in pieces) and (k == len(p) - 1 or p[k:] in pieces))
        self.pair, self.rank, self.joined = (np.array(c, np.int64) for c in zip(*pairs)) if pairs else [np.zeros(1, np.int64)] * 3
        for text in TRIED:
            if self(pa.array([text]))[0].tolist() != self.library.encode(text):
                raise ValueError("the model is no byte-pair model with byte fallback and plain normalisation")

    def symbol(self, part: str, pieces: dict[str, int]) -> int:
        return pieces[part] if part in pieces else self.char[ord(part)]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of neighbours."""
        pair = left * (self.size + CODE_POINTS) + right
        at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        return np.where(self.pair[at] == pair, self.rank[at], NONE), self.joined[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of all words and the word that each belongs to, in order."""
        done = []
        rank, joined = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)
        rank[:-1], joined[:-1] = self.look_up(symbols[:-1], symbols[1:])
        rank[np.flatnonzero(word[:-1] != word[1:])] = NONE
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat((rank << np.int64(32)) | np.arange(len(rank)), first)
            open_words = best < NONE << np.int64(32)
            stays = np.repeat(open_words, np.diff(first, append=len(symbols)))
            done.append((word[~stays], symbols[~stays]))
            at = best[open_words] & np.int64(0xFFFFFFFF)
            symbols[at], rank[at] = joined[at], rank[at + 1]
            stays[at + 1] = False
            place = (np.cumsum(stays) - 1)[at]
            symbols, word, rank, joined = symbols[stays], word[stays], rank[stays], joined[stays]
            for left in (place, place[place > 0] - 1):  # the pairs that the new symbols stand in
                left = left[left + 1 < len(symbols)]
                left = left[word[left] == word[left + 1]]
                rank[left], joined[left] = self.look_up(symbols[left], symbols[left + 1])
        words, symbols = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*done)) if done else (word, symbols)
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    @cached_property
    def table(self) -> dict[int, tuple[int, int]]:
        return {p: (r, j) for p, r, j in zip(self.pair.tolist(), self.rank.tolist(), self.joined.tolist())}

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The final symbols of one word of any length."""
        n = len(symbols)
        after, before, heap = [*range(1, n), -1], [*range(-1, n - 1)], []

        def add(left: int) -> None:
            right = after[left] if left >= 0 else -1
            found = self.table.get(symbols[left] * (self.size + CODE_POINTS) + symbols[right]) if right >= 0 else None
            if found:
                heapq.heappush(heap, (found[0], left, right, symbols[left], symbols[right], found[1]))

        for left in range(n):
            add(left)
        while heap:
            _, left, right, was_left, was_right, joined = heapq.heappop(heap)
            if symbols[left] != was_left or symbols[right] != was_right or after[left] != right:
                continue  # one of them has been merged meanwhile
            symbols[left], symbols[right], after[left] = joined, -1, after[right]
            if after[right] >= 0:
                before[after[right]] = left
            add(left)
            add(before[left])
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given words, and the n + 1 offsets of each word's ids."""
        text = text_bytes(words)[0].tobytes().decode().replace(" ", SPACE)
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        symbols, word = self.char[code], np.repeat(np.arange(len(words)), length)
        short = (length <= LONG)[word]
        parts = [self.merge(symbols[short], word[short])]
        ends = np.cumsum(length)
        for k in np.flatnonzero(length > LONG):
            merged = np.array(self.merge_long(symbols[ends[k] - length[k] : ends[k]].tolist()), np.int64)
            parts.append((merged, np.full(len(merged), k)))
        symbols, word = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        other = np.flatnonzero(symbols >= self.size)
        if len(other):  # characters that are no piece are spelled in bytes
            spelled = [chr(c).encode() for c in (symbols[other] - self.size).tolist()]
            times = np.ones(len(symbols), np.int64)
            times[other] = [len(s) for s in spelled]
            place = np.repeat(symbols >= self.size, times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[place] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbols, np.searchsorted(word, np.arange(len(words) + 1))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the n + 1 offsets of each text's ids."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar("", texts.type), texts, " "))
        data, offsets = text_bytes(texts)
        first = data == 32
        first[1:] &= data[:-1] != 32
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(first)
        edges = np.append(start, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        ids, ends = self.encode_words(words.dictionary)
        place = words.indices.to_numpy(zero_copy_only=False)
        size = np.diff(ends)[place]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = ids[np.repeat(ends[place] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, offsets)]


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the piece ids of each whole text with the model's end id behind them.

    ``model`` is the content of a SentencePiece model file.  Null and empty texts
    consist of the end id alone, and repeated rows stay as they are.  ``carry`` names
    the columns to return (all by default); a column ``ids`` is replaced.
    """
    kept = [c for c in (carry or docs.columns) if c in other_columns(docs, ["ids"])]
    # tasks of one Python process see the same object and so share the encoder
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slices(batches, "_text"):
            encoder = encoder or shared.value.get("encoder") or shared.value.setdefault("encoder", PieceEncoder(shared.value["model"]))
            ids, offsets = encoder(batch.column("_text"))
            ids = np.insert(ids, offsets[1:], encoder.library.eos_id()).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array((offsets + np.arange(len(offsets))).astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], names=[*kept, "ids"])

    fields = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "ids array<int>"])
    return docs.select(*kept, F.col(text).alias("_text")).mapInArrow(encode, fields)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for; null ids give an empty text."""
    kept = other_columns(encoded, ["decoded"])
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = None
        for batch in batches:
            library = library or SentencePieceProcessor(model_proto=shared.value)
            texts = [library.decode(row.values.to_numpy().tolist()) if row.is_valid else "" for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "decoded"])

    fields = ", ".join([*(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept), "decoded string"])
    return encoded.select(*kept).mapInArrow(decode, fields)

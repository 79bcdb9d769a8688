"""Corpus tokenization into word and piece tables.

Words are whitespace tokens with their position.  A subword segmenter is
applied to the *distinct* words only and joined back, so an expensive
segmenter (for example a caller's pandas UDF) runs once per word type, not
once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import code_point_pieces, ws_tokens


def word_table(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, word_idx, word) for every whitespace token."""
    return df.select(key, F.posexplode(ws_tokens(F.col(text))).alias("word_idx", "word")).withColumn(
        "word_idx", F.col("word_idx").cast("int"))


def piece_table(words: DataFrame, key: str, segment: Callable[[Column], Column] = code_point_pieces) -> DataFrame:
    """(key, word_idx, piece_idx, piece): ``segment`` runs on distinct words, then joins back."""
    types = words.select("word").distinct().select(
        "word", F.posexplode(segment(F.col("word"))).alias("piece_idx", "piece"))
    return words.join(types, "word").select(key, "word_idx", F.col("piece_idx").cast("int"), "piece")


def detokenize(pieces: DataFrame, key: str, continuation: str = "##") -> DataFrame:
    """Text per key from ordered pieces, continuation pieces glued to the previous one."""
    g = pieces.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("word_idx", "piece_idx", "piece"))).alias("_p"))
    joined = F.array_join(F.transform("_p", lambda p: p["piece"]), " ")
    return g.select(key, F.replace(joined, F.lit(" " + continuation), F.lit("")).alias("text"))


def library_pieces(load_tokenizer: Callable[[], Callable[[list[str]], list[list[str]]]]) -> Callable[[Column], Column]:
    """A segmenter for ``piece_table`` from a tokenizer library.

    ``load_tokenizer`` runs once per task and gives a function from words to their pieces.
    """
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = load_tokenizer()
        for words in batches:
            yield pa.array(tokenize(words.to_pylist()), pa.list_(pa.string()))

    segment.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(segment, "array<string>")


def json_tokenizer(content: str) -> Callable[[], Callable[[list[str]], list[list[str]]]]:
    """Loads a tokenizer from the content of its JSON file."""
    def load() -> Callable[[list[str]], list[list[str]]]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content)
        return lambda words: [e.tokens for e in tokenizer.encode_batch(words, add_special_tokens=False)]

    return load

"""Pretraining corpus: cleanup, profiling, fixed-size blocks and masked-LM examples.

A file's token stream is cut into blocks inside the row that holds the file,
so blocks never cross files and no shuffle is needed; a group holding a third
of all files just means more rows of the same cheap projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.hashing import global_position, seeded_hash
from ledgerline.functions.text import collapse_spaces, delete_fillers, strip_tags, ws_tokens

CLEANUP_STEPS = ("tags", "fillers", "spaces")
BLOCK_BODY = 510
MASK_TOKEN = "<mask>"


def clean_text(text: Column, steps: Sequence[str] = CLEANUP_STEPS) -> Column:
    """Apply the selected cleanup steps in their fixed order: tags, fillers, spaces."""
    unknown = set(steps) - set(CLEANUP_STEPS)
    if unknown:
        raise ValueError(f"unknown cleanup steps: {sorted(unknown)}")
    out = text
    if "tags" in steps:
        out = strip_tags(out)
    if "fillers" in steps:
        out = delete_fillers(out)
    if "spaces" in steps:
        out = collapse_spaces(out)
    return out


def token_blocks(files: DataFrame, tokens: str, body: int = BLOCK_BODY, start: str = "<s>", end: str = "</s>",
                 keys: Sequence[str] = ("file_id", "group_name")) -> DataFrame:
    """One row per (file, block_idx): start token, ``body`` tokens, end token.

    The final partial chunk is dropped.  Block starts are exploded first, so
    the token array is materialised once per file and only sliced per block.
    """
    n_blocks = F.floor(F.size(tokens) / F.lit(body)).cast("int")
    starts = F.when(n_blocks > 0, F.sequence(F.lit(0), n_blocks - 1)).otherwise(F.array().cast("array<int>"))
    exploded = files.select(*keys, tokens, F.explode(starts).alias("block_idx"))
    block = F.concat(F.array(F.lit(start)), F.slice(tokens, F.col("block_idx") * body + 1, body), F.array(F.lit(end)))
    return exploded.select(*keys, F.col("block_idx").cast("int"), block.alias("tokens"))


def _uniform(*parts: Column) -> Column:
    """A value in [0, 1) from a 53-bit slice of xxhash64 of the parts."""
    h = F.xxhash64(*parts)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def block_vocabulary(blocks: DataFrame, specials: Sequence[str]) -> DataFrame:
    """Distinct non-special tokens of all blocks with dense ids in a seeded-hash order."""
    toks = blocks.select(F.explode("tokens").alias("token")).filter(~F.col("token").isin(*specials)).distinct()
    ranked = global_position(toks, seeded_hash(F.col("token")), "token", out="token_id")
    return ranked.select("token_id", "token")


def mask_blocks(blocks: DataFrame, vocab: DataFrame, vocab_size: int, p: float = 0.15, seed: int = 0,
                epoch: int = 0, specials: Sequence[str] = ("<s>", "</s>")) -> DataFrame:
    """Masked-LM inputs and labels with the 80/10/10 replacement rule.

    Every draw is a hash of (seed, epoch, file_id, block_idx, position, salt),
    so results do not depend on partitioning.  Random replacements are drawn
    as vocabulary ids and resolved by one join on the id (about 1.5% of
    positions), then folded back into their block.
    """
    spec = F.array(*[F.lit(s) for s in specials])
    key = [F.lit(seed), F.lit(epoch), F.col("file_id"), F.col("block_idx")]

    def draw(tok: Column, i: Column) -> Column:
        sel = ~F.array_contains(spec, tok) & (_uniform(*key, i, F.lit(1)) < F.lit(p))
        r = _uniform(*key, i, F.lit(2))
        action = F.when(~sel, F.lit(0)).when(r < 0.8, F.lit(1)).when(r < 0.9, F.lit(2)).otherwise(F.lit(3))
        rid = F.floor(_uniform(*key, i, F.lit(3)) * F.lit(vocab_size)).cast("long")
        return F.struct(action.alias("a"), rid.alias("rid"))

    drawn = blocks.select("file_id", "block_idx", "tokens", F.transform("tokens", draw).alias("_d"))
    # random replacements: one row per drawn position, resolved against the vocabulary by id
    picks = drawn.select(
        "file_id", "block_idx",
        F.posexplode(F.transform("_d", lambda d: F.when(d["a"] == 2, d["rid"]))).alias("pos", "rid"),
    ).filter(F.col("rid").isNotNull())
    resolved = picks.join(vocab.withColumnRenamed("token_id", "rid"), "rid").groupBy("file_id", "block_idx").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("pos").cast("int"), F.col("token")))).alias("_rep")
    )
    j = drawn.join(resolved, ["file_id", "block_idx"], "left")

    def out_token(tok: Column, i: Column) -> Column:
        d = F.get(F.col("_d"), i)
        return (
            F.when(d["a"] == 1, F.lit(MASK_TOKEN))
            .when(d["a"] == 2, F.try_element_at(F.col("_rep"), i.cast("int")))
            .otherwise(tok)
        )

    def label(tok: Column, i: Column) -> Column:
        return F.when(F.get(F.col("_d"), i)["a"] > 0, tok)

    return j.select(
        "file_id", "block_idx",
        F.transform("tokens", out_token).alias("input_tokens"),
        F.transform("tokens", label).alias("labels"),
    )


def corpus_tokens(value: Column) -> Column:
    return ws_tokens(value)

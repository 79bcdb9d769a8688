"""Text rules shared by corpus, retrieval and tagging jobs.

All of these are Column expressions, so they run inside whole-stage codegen
next to the scan instead of in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token boundaries of the plain whitespace tokenizer: runs of space, tab, CR, LF.
WS_SPLIT_RE = "[ \t\r\n]+"

# White space as Python's str.strip() sees it (Unicode spaces plus the
# separator controls \x1c-\x1f).
STRIP_RE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Filler runs left in extracted report text: six dots or six stars, each
# separated by single spaces.
FILLERS = [". . . . . .", "* * * * * *"]

# ASCII punctuation, the set removed by the word-level cleaners.
ASCII_PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim white space of every kind at both ends."""
    return F.regexp_replace(col_of(c), STRIP_RE, "")


def ws_tokens(c: Column | str) -> Column:
    """Pieces of the text split at runs of space/tab/CR/LF, empty pieces dropped."""
    return F.filter(F.split(col_of(c), WS_SPLIT_RE), lambda t: t != "")


def ws_token_count(c: Column | str) -> Column:
    return F.size(ws_tokens(c))


def space_words(c: Column | str) -> Column:
    """Split at single spaces, keeping empty strings (so '' is one word)."""
    return F.split(col_of(c), " ", -1)


def strip_tags(c: Column | str) -> Column:
    """Delete every shortest '<...>' that does not cross a line feed."""
    return F.regexp_replace(col_of(c), "<[^>\n]*>", "")


def delete_fillers(c: Column | str) -> Column:
    out = col_of(c)
    for f in FILLERS:
        out = F.replace(out, F.lit(f), F.lit(""))
    return out


def collapse_spaces(c: Column | str) -> Column:
    """Collapse runs of spaces to one and trim white space at both ends."""
    return strip_ws(F.regexp_replace(col_of(c), " {2,}", " "))


def code_point_pieces(token: Column, width: int = 3, prefix: str = "##") -> Column:
    """Cut a token into consecutive ``width``-code-point pieces.

    Later pieces get ``prefix``; an empty token gives no pieces.  ``substring``
    counts code points, so surrogate pairs stay whole.
    """
    n = F.ceil(F.length(token) / F.lit(width)).cast("int")
    return F.when(n <= 0, F.array().cast("array<string>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.concat(
                F.when(i > 0, F.lit(prefix)).otherwise(F.lit("")),
                F.substring(token, i * width + 1, width),
            ),
        )
    )

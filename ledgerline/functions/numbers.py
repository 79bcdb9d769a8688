"""Number rules shared by table cells, program literals and operands.

Casting strings to double directly accepts forms such as ``1d``, ``0x1p3``,
``nan`` and ``inf``; every cast here is guarded by a plain decimal pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one dot (either side may be empty but not
# both); no exponent, no special values.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WS_TRIM_RE = r"(?U)^\s+|\s+$"


def ws_trim(c: Column) -> Column:
    """Trim white space of every kind (``trim`` only removes spaces)."""
    return F.regexp_replace(c, WS_TRIM_RE, "")


def decimal_or_null(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_RE), c.cast("double"))


def number_or_percent(c: Column) -> Column:
    """Commas removed; a decimal, else a '%' number divided by 100, else NULL."""
    s = F.regexp_replace(c, ",", "")
    pct = F.trim(F.regexp_replace(s, "%", ""))
    return F.coalesce(
        decimal_or_null(s),
        F.when(F.instr(s, "%") > 0, decimal_or_null(pct) / F.lit(100.0)),
    )


def cell_value(raw: Column) -> Column:
    """Typed value of a report table cell.

    Every '$' is removed, the text is cut at the first '(', trimmed, and then
    read as in ``number_or_percent``: '$ 1,250' is 1250, '12.5%' 0.125,
    '-5 ( 5 )' -5, while '(5)' and '1d' are NULL.
    """
    s = F.regexp_replace(raw, r"\$", "")
    s = F.substring_index(s, "(", 1)
    return number_or_percent(ws_trim(s))


def literal_value(arg: Column) -> Column:
    """Value of a program literal: number, percentage or ``const_N``."""
    const = F.regexp_extract(arg, r"^const_(.*)$", 1)
    return F.coalesce(
        number_or_percent(arg),
        F.when(arg == "const_m1", F.lit(-1.0)),
        F.when(arg.startswith("const_"), decimal_or_null(const)),
    )


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def number_text(x: Column) -> Column:
    """A double as plain decimal text: '358000.0', '2.99558', '0.00001'.

    Up to 5 decimals are kept (answers are rounded to 5 places first) and at
    least one digit follows the dot; values beyond the decimal range fall back
    to Spark's own text form.
    """
    d = x.try_cast("decimal(38,5)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(d, "0+$", ""), "\\.$", ".0")
    return F.coalesce(trimmed, x.cast("string"))

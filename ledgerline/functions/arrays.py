"""Array-expression helpers.

Catalyst may inline an intermediate column into the expressions that use
it.  When that use sits inside a higher-order function's lambda, the
inlined expression is evaluated once per array element instead of once per
row.  ``let`` evaluates a value once and binds it as a lambda variable, which
is never re-evaluated, so the body can use it freely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated exactly once per row."""
    return F.get(F.transform(F.array(value), body), 0)

"""Worked cases of cell parsing, program parsing, execution and equivalence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.numbers import cell_value, literal_value

# a made-up report table with the cell forms the parser must handle
TABLE = [
    ["", "2020", "2021"],
    ["sales", "$ 1,000", "$ 1,250"],
    ["costs", "( 86 )", "-5 ( 5 )"],
    ["margin", "12.5%", "7%"],
    ["sales", "10", "30"],  # a repeated label: the later row wins
    ["empty"],
]


@pytest.mark.parametrize(
    "raw, expected",
    [("$ 1,250", 1250.0), ("12.5%", 0.125), ("-5 ( 5 )", -5.0), ("(5)", None), ("1d", None), ("", None),
     ("nan", None), ("inf", None), ("1e3", None), (".5", 0.5), ("n/a", None), ("—", None)],
)
def test_cell_values(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "raw string").select(cell_value(F.col("raw"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "lit, expected",
    [("1,200", 1200.0), ("5%", 0.05), ("const_100", 100.0), ("const_m1", -1.0), ("abc", None)],
)
def test_literal_values(spark, lit, expected):
    got = spark.createDataFrame([(lit,)], "a string").select(literal_value(F.col("a"))).first()[0]
    assert got == expected

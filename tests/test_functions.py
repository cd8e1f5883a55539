"""Column expressions: splitting, parsing and rendering feed text."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from feedyard.functions import parse, text


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("line,expected", [
    ("a,b,,", ["a", "b", "", ""]), ("a,,b", ["a", "", "b"]), ("", [""]), ("1,,", ["1", "", ""]),
])
def test_split_keep_empty(spark, line, expected):
    assert _one(spark, text.split_keep_empty("v"), line) == expected


@pytest.mark.parametrize("line,expected", [
    ("a,b,,", ["a", "b"]), ("a,,b", ["a", "", "b"]), (",,,", []), ("", [""]),
])
def test_split_drop_trailing(spark, line, expected):
    assert _one(spark, text.split_drop_trailing("v"), line) == expected


@pytest.mark.parametrize("value,expected", [(5.0, "5.0"), (12345678.9, "1.23456789E7"), (0.0001, "1.0E-4")])
def test_to_text_uses_java_notation(spark, value, expected):
    assert _one(spark, text.to_text("v"), value, "v double") == expected


def test_concat_text_null_propagates(spark):
    df = spark.createDataFrame([("BOOK", "IS1"), ("BOOK", None)], "a string, b string")
    assert [r[0] for r in df.select(text.concat_text("a", "b")).collect()] == ["BOOKIS1", None]


@pytest.mark.parametrize("value,expected", [("12", 12), ("-7", -7), ("+3", 3), ("", None), ("1.5", None),
                                            ("99999999999999999999", None), (" 1", None)])
def test_parse_long(spark, value, expected):
    assert _one(spark, parse.parse_long("v"), value) == expected


@pytest.mark.parametrize("value,expected", [("1.25", 1.25), ("-3", -3.0), ("", None), ("1e3", None), ("abc", None)])
def test_parse_decimal(spark, value, expected):
    assert _one(spark, parse.parse_decimal("v"), value) == expected


@pytest.mark.parametrize("value,expected", [("1e3", 1000.0), (" 12.5 ", 12.5), ("abc", None), ("", None), ("nan", None)])
def test_parse_number(spark, value, expected):
    assert _one(spark, parse.parse_number("v"), value) == expected


@pytest.mark.parametrize("value,ok", [("03/07/2018", True), ("2018-03-07", True), ("02/30/2018", False),
                                      ("3/7/2018", False), ("", False)])
def test_parse_feed_date(spark, value, ok):
    assert (_one(spark, parse.parse_feed_date("v"), value) is not None) == ok

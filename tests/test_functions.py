"""Cleaning expressions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martkit.functions import (
    MISSING,
    content_key,
    day_ordinal,
    first_and_last_name,
    first_and_second_name,
    list_tokens,
    month_number,
    release_date,
    sentinel_to_long,
)


def test_missing_marker_becomes_zero_and_null_stays(spark):
    df = spark.createDataFrame([("1994",), (MISSING,), (None,)], "y STRING")
    assert [r[0] for r in df.select(sentinel_to_long("y")).collect()] == [1994, 0, None]


@pytest.mark.parametrize("text", ["abc", " 1994 ", "-5", "+7", ""])
def test_other_text_fails_the_cast(spark, text):
    df = spark.createDataFrame([(text,)], "y STRING")
    with pytest.raises(PySparkException):
        df.select(sentinel_to_long("y")).collect()


NAMES = [("Ana Maria Cruz",), ("Ana",), ("Ana  Cruz",), (None,), ("Ana ",), ("",)]


def test_first_and_second_token(spark):
    df = spark.createDataFrame(NAMES, "n STRING")
    first, second = first_and_second_name("n")
    got = [tuple(r) for r in df.select(first, second).collect()]
    assert got == [("Ana", "Maria"), ("Ana", MISSING), ("Ana", ""), (None, None), ("Ana", ""), ("", MISSING)]


def test_first_and_last_token(spark):
    df = spark.createDataFrame(NAMES, "n STRING")
    first, last = first_and_last_name("n")
    got = [tuple(r) for r in df.select(first, last).collect()]
    assert got == [("Ana", "Cruz"), ("Ana", MISSING), ("Ana", "Cruz"), (None, None), ("Ana", ""), ("", MISSING)]


def test_month_date_and_ordinal(spark):
    rows = [(2001, "FEB", 3), (2001, "JAN", 31), (2001, "FEB", 1), (2001, "feb", 3), (2001, "FEB", None),
            (2001, "FEB", 30), (None, "MAR", 1), (2001, "Sept", 2), (2001, None, 2)]
    df = spark.createDataFrame(rows, "y BIGINT, m STRING, d BIGINT")
    month = month_number("m")
    got = [tuple(r) for r in df.select(month, release_date("y", month, "d"), day_ordinal("y", month, "d")).collect()]
    assert got == [
        (2, dt.date(2001, 2, 3), 730398),
        (1, dt.date(2001, 1, 31), 730396),
        (2, dt.date(2001, 2, 1), 730396),
        (None, None, None),
        (2, None, None),
        (2, None, 730425),
        (3, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_list_tokens_are_untrimmed(spark):
    df = spark.createDataFrame([("A,B",), ("A, B",), (MISSING,), ("",), (None,)], "g STRING")
    got = [r[0] for r in df.select(F.explode(list_tokens("g"))).collect()]
    assert got == ["A", "B", "A", " B", MISSING, ""]


def test_content_key_is_sha1_hex(spark):
    df = spark.createDataFrame([("Drama",)], "g STRING")
    assert df.select(content_key("g")).first()[0] == "553745b0f036a223e007b33e4874413cd6650e1f"

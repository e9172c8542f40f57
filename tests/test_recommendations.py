"""Recommendations: who gets them, what they leave out, and whether they follow a voter's taste."""

from __future__ import annotations

import random

import pytest

from martkit.operators.numbering import number_rows

VOTES = "uconst STRING, tconst STRING, rating BIGINT"


def test_rows_are_numbered_in_order(spark):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS v")
    assert all(r.v + 3 == r.n for r in number_rows(df, "v", name="n", first=3).collect())
    assert number_rows(df.where("false"), "v").collect() == []

"""Typed loads, title documents, live ratings and caller-defined checks."""

from __future__ import annotations

import pytest

from martkit.plans import movie_reports, product_quality, title_documents, typed_load
from martkit.plans.sql import load
from martkit.streaming import ratings
from tests.compare import assert_same
from tests.conftest import data_dir

JOBS = {
    "credit_category_by_decade": movie_reports.credit_category_by_decade,
    "genre_pair_cooccurrence": movie_reports.genre_pair_cooccurrence,
    "live_title_ratings": ratings.live_title_ratings,
    "product_quality_issues": product_quality.product_quality_issues,
    "title_documents": title_documents.title_documents,
    "typed_movie_load": typed_load.typed_movie_load,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_duckdb(spark, name, folder):
    root = data_dir(folder)
    assert_same(JOBS[name](spark, root), load(name), root)


def test_rows_that_do_not_fit_are_set_aside(spark):
    rows = spark.createDataFrame([("1994",), ("\\N",), (None,), ("",), ("-5",), (" 7",), ("7\n",), ("9" * 19,)], "startYear STRING")
    typed, rejected = typed_load.typed_rows(rows, ["startYear"], [])
    assert sorted(r[0] or 0 for r in typed.collect()) == [0, 0, 1994]
    assert rejected.count() == 5 and {r["reason"] for r in rejected.collect()} == {"startYear is no number"}
    films = [(1994, "FEB", 28), (1994, "FEB", 30), (1994, "Feb", 1), (None, "FEB", 30), (1994, None, 1)]
    typed, rejected = typed_load.typed_rows(spark.createDataFrame(films, "Year BIGINT, Release_Month STRING, Release_Date BIGINT"), [], [])
    assert sorted(str(r["released"]) for r in typed.collect()) == ["1994-02-28", "None", "None"]
    assert sorted(r["reason"] for r in rejected.collect()) == ["no such day", "unknown month"]


def test_any_check_can_replace_the_built_in_one(spark):
    def timed(document):
        if document["last_modified_t"] is None:
            yield {"issue": "no time", "value": None}

    root = data_dir("odd")
    found = product_quality.product_quality_issues(spark, root, timed)
    assert found.count() == spark.read.parquet(f"{root}/food_products.parquet").where("last_modified_t is null").count()

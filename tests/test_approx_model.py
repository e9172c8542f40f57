"""Approximate aggregates within their promised error, and the rating model against a mean predictor."""

from __future__ import annotations

import math

import pytest

from martkit.plans import approx, rating_model
from martkit.plans.movie_mart import MovieSources
from martkit.plans.sql import load
from tests.compare import duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_people_per_category_within_error(spark, folder):
    root = data_dir(folder)
    got = {r["category"]: (r["credits"], r["approx_people"])
           for r in approx.approx_people_per_category(spark, root).collect()}
    _, rows = duckdb_rows("SELECT category, count(*), count(DISTINCT nconst) FROM title_principals GROUP BY 1", root)
    assert set(got) == {r[0] for r in rows}
    for category, credits, people in rows:
        c, a = got[category]
        assert c == credits
        if people < 1000:
            assert a == people
        else:
            assert abs(a - people) <= 0.05 * people


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_rating_quantiles_rank_within_one_percent(spark, folder):
    root = data_dir(folder)
    got = {r["titleType"]: r for r in approx.approx_rating_quantiles(spark, root).collect()}
    sql = load("build_title") + " WHERE averageRating IS NOT NULL"
    _, rows = duckdb_rows(f"SELECT titleType, list(averageRating ORDER BY averageRating) FROM ({sql}) GROUP BY 1", root)
    assert set(got) == {r[0] for r in rows}
    for title_type, values in rows:
        n = len(values)
        r = got[title_type]
        assert r["rated"] == n and r["p50"] <= r["p90"]
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_rating_model_learns_planted_signal(spark):
    """Made-up titles whose rating depends on type, year and genre: the model must find it."""
    import random
    rnd = random.Random(3)
    rows, credits = [], []
    for i in range(3000):
        kind = rnd.choice(["movie", "short", "tvEpisode"])
        year = rnd.randint(1950, 2020)
        genres = rnd.choice(["Drama", "Comedy", "Drama,Comedy", "Horror"])
        rating = 5 + (1.5 if kind == "movie" else 0) + (year - 1950) / 35 - (1.2 if "Horror" in genres else 0)
        rating += rnd.gauss(0, 0.3)
        rated = i % 5 != 0
        rows.append((f"t{i}", kind, f"T{i}", f"T{i}", 0, year, 0, 90, genres, "d", "w",
                     round(rating, 1) if rated else None, 50 if rated else None))
        credits.append((f"p{i % 300}", f"t{i}"))
    title = spark.createDataFrame(rows, "tconst STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, "
                                        "isAdult BIGINT, startYear BIGINT, endYear BIGINT, runtimeMinutes BIGINT, "
                                        "genres STRING, directors STRING, writers STRING, averageRating DOUBLE, "
                                        "numVotes BIGINT")
    principals = spark.createDataFrame(credits, "nconst STRING, tconst STRING")
    fitted = rating_model.train(rating_model.feature_frame(title, principals))
    assert fitted.holdout_rmse < 0.5 * fitted.baseline_rmse


def test_rating_model_no_worse_than_mean_on_the_tables(spark):
    """The title tables' ratings are independent of every feature, so the model must not fit noise."""
    m = MovieSources(spark, data_dir("sf0.1"))
    fitted = rating_model.train(rating_model.feature_frame(m.title, m.raw("title_principals")))
    assert fitted.holdout_rmse <= 1.01 * fitted.baseline_rmse


def test_leave_one_out_never_sees_own_rating(spark):
    title = spark.createDataFrame([("t1", 9.0), ("t2", 1.0), ("t3", None)], "tconst STRING, averageRating DOUBLE")
    principals = spark.createDataFrame([("p", "t1"), ("p", "t2"), ("p", "t3"), ("q", "t1")], "nconst STRING, tconst STRING")
    got = {r["tconst"]: r for r in rating_model.people_features(title, principals).collect()}
    assert got["t1"]["people_rating"] == 1.0 and got["t1"]["people_rated"] == 1
    assert got["t2"]["people_rating"] == 9.0
    assert got["t3"]["people_rating"] == 5.0 and got["t3"]["people"] == 1


def test_unrated_titles_are_predicted_near_the_rated_mean(spark):
    """Made-up titles whose ratings follow their votes, which unrated titles lack."""
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(1500):
        votes = rnd.randint(5, 100_000) if i % 5 else None
        rows.append((f"t{i}", "movie", f"T{i}", 2000, 90, "Drama", votes and round(7 + votes / 50_000, 1), votes))
    title = spark.createDataFrame(rows, "tconst STRING, titleType STRING, primaryTitle STRING, startYear BIGINT, "
                                        "runtimeMinutes BIGINT, genres STRING, averageRating DOUBLE, numVotes BIGINT")
    principals = spark.createDataFrame([(f"p{i}", f"t{i}") for i in range(1500)], "nconst STRING, tconst STRING")
    features = rating_model.feature_frame(title, principals)
    scored = rating_model.train(features).model.transform(features.where("averageRating is null"))
    assert abs(scored.agg({"prediction": "avg"}).first()[0] - 8.0) < 0.2

"""Film matching, distances between performers and rating factors: reference statements, plain search and hand-worked rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from martkit.functions import match_text
from martkit.operators.reach import busiest, distances
from martkit.plans import rating_factors, title_links
from martkit.plans.sql import load
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, job", [("catalogue_title_match", title_links.catalogue_title_match), ("rating_factors", rating_factors.rating_factors)])
def test_matches_duckdb(spark, name, job, folder):
    assert_same(job(spark, data_dir(folder)), load(name), data_dir(folder))


def test_match_text(spark):
    rows = {"Ærø—Blüten  (2)": "ærø blüten 2".replace("ø", "o").replace("ü", "u"), "STRASSE": "strasse", "Straße": "strasse", "éŁ đ": "el d",
            " ..! ": "", "": "", "Ночь_1": "ночь 1", "İstanbul": "istanbul", None: None}
    found = spark.createDataFrame([(t,) for t in rows], "t STRING").select("t", match_text("t")).collect()
    assert {r[0]: r[1] for r in found} == rows


def test_nearest_namesake_wins(spark):
    films = spark.createDataFrame([("Bjørn", 1950), ("Bjørn", 1950), ("BJORN!", None), ("bjorn", 1990), ("Ecole", 2000), ("?", 2000), ("Nobody", 1)], "Title STRING, Year BIGINT")
    basics = spark.createDataFrame(
        [("t1", "movie", "Björn", "Björn", "\\N"), ("t2", "movie", "Bjorn", "x", "1960"), ("t3", "movie", "x", "bjørn", "1940"), ("t4", "short", "Bjorn", "Bjorn", "1950"),
         ("t5", "movie", "School", "School", "\\N"), ("t6", "movie", "?", "!", "2000")], "tconst STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, startYear STRING")
    akas = spark.createDataFrame([("t5", "École"), ("t5", "ecole"), ("t4", "Ecole"), ("t9", "Ecole"), ("t5", None)], "titleId STRING, title STRING")
    found = {tuple(r) for r in title_links.match_titles(films, basics, akas).collect()}
    assert found == {("Bjørn", 1950, "t2", 10, 3), ("BJORN!", None, "t1", None, 3), ("bjorn", 1990, "t2", 30, 3), ("Ecole", 2000, "t5", None, 1)}


def _searched(links, start):
    titles, people = defaultdict(set), defaultdict(set)
    for person, title in links:
        titles[title].add(person)
        people[person].add(title)
    found, edge = {start: 0}, [start]
    while edge:
        edge = [(other, found[person] + 1) for person in edge for title in people[person] for other in titles.pop(title, ())]
        edge = [other for other, step in edge if found.setdefault(other, step) == step and step]
    return {person: found.get(person) for person in people}


def test_distances_equal_plain_search(spark):
    root = data_dir("odd")
    links = spark.read.parquet(f"{root}/title_principals.parquet").where("category IN ('actor', 'actress')").select("nconst", "tconst")
    rows = [tuple(r) for r in links.collect()]
    start = busiest(links, "nconst", "tconst")
    counts = defaultdict(set)
    for person, title in rows:
        counts[person].add(title)
    assert start == min(counts, key=lambda p: (-len(counts[p]), p))
    assert dict(map(tuple, title_links.costar_distance(spark, root).collect())) == _searched(rows, start)


def test_distances_along_a_chain_and_without_links(spark):
    chain = [(f"p{i}", f"t{i + d}") for i in range(9) for d in (0, 1)] + [("alone", "t99"), ("p3", "t3"), (None, "t1"), ("p1", None)]
    links = spark.createDataFrame(chain, "nconst STRING, tconst STRING")
    assert dict(map(tuple, distances(links, "nconst", "tconst", "p0").collect())) == {**{f"p{i}": i for i in range(9)}, "alone": None}
    assert busiest(links.where("false"), "nconst", "tconst") is None
    assert distances(links.where("false"), "nconst", "tconst", None).collect() == []


def test_explained_variance_by_hand(spark):
    rows = [("kind", "a", "t1", 2.0), ("kind", "a", "t2", 4.0), ("kind", "b", "t3", 8.0), ("kind", "b", "t4", 10.0),  # W = 4, T = 40
            ("single", "x", "t1", 2.0), ("single", "y", "t2", 4.0), ("flat", "x", "t1", 7.1), ("flat", "x", "t2", 7.1), ("flat", "y", "t2", 7.1)]
    found = rating_factors.explained_variance(spark.createDataFrame(rows, "factor STRING, value STRING, tconst STRING, rating DOUBLE"), ("kind", "single", "flat", "none"))
    got = {r.factor: tuple(r)[1:] for r in found.collect()}
    assert got.pop("kind") == (4, 2, pytest.approx(1 - (4 / 2) / (40 / 3)))
    assert got == {"single": (2, 2, None), "flat": (2, 2, None), "none": (0, 0, None)}

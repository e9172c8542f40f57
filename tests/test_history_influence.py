"""Version histories against a reference statement, and influence against a dense matrix."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.operators.history import valid_at, version_history
from martkit.operators.influence import _kept_by, influence
from martkit.plans import products
from martkit.plans.sql import load
from tests.compare import assert_same
from tests.conftest import data_dir

LINKS = "member STRING, group STRING"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_history(spark, folder):
    assert_same(products.product_history(spark, data_dir(folder)), load("product_history"), data_dir(folder))


def test_late_and_repeated_versions_leave_no_gaps(spark):
    rows = [("a", 30, "c"), ("a", 10, "a"), ("a", 10, "a"), ("a", 20, "b"), ("b", 5, "x"), ("b", None, "y"), ("a", 20, "b2"), (None, 7, "n")]
    history = version_history(spark.createDataFrame(rows, "id STRING, t BIGINT, v STRING"), "id", "t")
    assert {tuple(r) for r in history.collect()} == {("a", 1, 10, 20, "a"), ("a", 2, 20, 30, "b"), ("a", 3, 30, None, "c"), ("b", 1, 5, None, "x"), (None, 1, 7, None, "n")}
    asked = spark.createDataFrame([("a", 9), ("a", 10), ("a", 29), ("a", 99), ("c", 1), ("a", 29)], "id STRING, at BIGINT")
    assert {(r.id, r["at"], r.v) for r in valid_at(history, asked, "id", "at").collect()} == {("a", 9, None), ("a", 10, "a"), ("a", 29, "b"), ("a", 99, "c"), ("c", 1, None)}


def test_influence_equals_dense_matrix(spark):
    rnd = random.Random(8)
    people, groups = [f"p{i}" for i in range(25)], [f"t{i}" for i in range(12)]
    backs = {(p, t) for p in people[:20] for t in rnd.sample(groups, 2)} | {("p0", "empty"), ("p24", "empty")}
    belongs = {(p, t) for t in groups for p in rnd.sample(people, 3)} | {("p1", t) for t in groups}
    matrix = np.full((25, 25), 1 / 25)
    for i, person in enumerate(people):
        own = [t for p, t in backs if p == person and t != "empty"]
        if own:
            row = np.zeros(25)
            for title in own:
                inside = [people.index(p) for p, t in belongs if t == title]
                row[inside] += 1 / len(own) / len(inside)
            matrix[i] = 0.85 * row + 0.15 / 25
    want = np.full(25, 1 / 25)
    for _ in range(500):
        want = want @ matrix
    found = influence(spark.createDataFrame([(p,) for p in people * 2], "member STRING"), spark.createDataFrame([*backs, *backs], LINKS), spark.createDataFrame([*belongs, *belongs], LINKS))
    got = {r.member: r.influence for r in found.collect()}
    assert [got[p] for p in people] == pytest.approx(want, rel=1e-4) and sum(got.values()) == pytest.approx(1)


def test_influence_without_links_is_equal(spark):
    none = spark.createDataFrame([], LINKS)
    people = spark.createDataFrame([("a",), ("b",), (None,)], "member STRING")
    assert [r.influence for r in influence(people, none, none).collect()] == pytest.approx([0.5, 0.5])
    assert influence(people.where("false"), none, none).collect() == []


def test_links_stay_where_they_are(spark):
    links = _kept_by(spark.range(2000).selectExpr("id % 90 AS id", "id AS to"), "id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = links.withColumn("before", F.spark_partition_id()).join(spark.range(80), "id").withColumn("after", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        links.unpersist()
    assert len(joined) == 1780 and len({r.after for r in joined}) > 1 and all(r.before == r.after for r in joined)

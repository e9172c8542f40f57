"""Product finds, counts, document changes and the streaming jobs."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from martkit.plans import products
from martkit.plans.sql import load
from martkit.sources.tables import FOOD_PRODUCTS, MOVIE_SOURCES
from martkit.streaming import credits, products as product_streams
from tests.compare import assert_same
from tests.conftest import data_dir

JOBS = {
    "products_in_category_list": products.products_in_category_list,
    "products_modified_since": products.products_modified_since,
    "count_plastic_packaging": products.count_plastic_packaging,
    "products_by_place_and_store": products.products_by_place_and_store,
    "brand_products_with_name": products.brand_products_with_name,
    "brands_in_list_first_five": products.brands_in_list_first_five,
    "product_counts": products.product_counts,
    "product_insert_remove": products.product_insert_remove,
    "products_current": product_streams.products_current,
    "product_changes_per_day": product_streams.product_changes_per_day,
    "credits_stream_dedupe": credits.credits_stream_dedupe,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_duckdb(spark, name, folder):
    root = data_dir(folder)
    assert_same(JOBS[name](spark, root), load(name), root)


def _doc(i, t, name="n", code=None):
    return (i, code or i, name, "Corvo", "bot", None, "Plastic", None, None, t)


def test_current_keeps_newest_across_restarts(spark, scratch):
    """A late row never replaces a newer version; a rerun adds nothing twice."""
    root = os.path.join(scratch, f"feed-{uuid.uuid4().hex[:8]}")
    path = os.path.join(root, "food_products.parquet")
    first = [_doc("001", 10, "old"), _doc("001", 20, "new"), _doc("002", None, "untimed"),
             _doc("003", 5, "a"), _doc("003", 5, "a")]
    spark.createDataFrame(first, FOOD_PRODUCTS).coalesce(1).write.parquet(path)
    got = {r["_id"]: r for r in product_streams.products_current(spark, root).collect()}
    assert got["001"]["product_name"] == "new" and got["002"]["product_name"] == "untimed"
    # Late row for 001, newer row for 002 (which had only a NULL time), new id 004.
    later = [_doc("001", 15, "late"), _doc("002", 1, "timed"), _doc("004", 7, "fresh")]
    spark.createDataFrame(later, FOOD_PRODUCTS).coalesce(1).write.mode("append").parquet(path)
    got = {r["_id"]: r for r in product_streams.products_current(spark, root).collect()}
    assert got["001"]["product_name"] == "new"
    assert got["002"]["product_name"] == "timed"
    assert sorted(got) == ["001", "002", "003", "004"]
    again = product_streams.products_current(spark, root)
    assert again.count() == 4
    days = product_streams.product_changes_per_day(spark, root).collect()
    assert sum(r["changes"] for r in days) == 7  # eight rows, one without a time


def test_credit_counts_survive_restart(spark, scratch):
    root = os.path.join(scratch, f"feed-{uuid.uuid4().hex[:8]}")
    path = os.path.join(root, "title_principals.parquet")
    rows = [("t1", 1, "nm0", "self", "x"), ("t1", 1, "nm0", "self", "x"), ("t2", 1, "nm0", "actor", "x")]
    spark.createDataFrame(rows, MOVIE_SOURCES["title_principals"]).coalesce(1).write.parquet(path)
    credits.credits_stream_dedupe(spark, root).collect()
    spark.createDataFrame([("t1", 2, "nm0", "actor", None)], MOVIE_SOURCES["title_principals"]) \
        .coalesce(1).write.mode("append").parquet(path)
    got = {(r["nconst"], r["tconst"]): r["credits"] for r in credits.credits_stream_dedupe(spark, root).collect()}
    assert got == {("nm0", "t1"): 3, ("nm0", "t2"): 1}


def test_insert_remove_replaces_existing_id(spark):
    root = data_dir("sf0.001")
    base = products.latest_per_id(products.documents(spark, root))
    existing = base.select("_id").first()["_id"]
    doc = dict(products.SPARSE_DOCUMENT, _id=existing)
    out = {r["stage"]: r for r in products.product_insert_remove(spark, root, doc).collect()}
    n = base.count()
    assert (out["after_insert"]["documents"], out["after_insert"]["matches"]) == (n, 1)
    assert (out["after_remove"]["documents"], out["after_remove"]["matches"]) == (n - 1, 0)
    snap = spark.table("products.collection").where(F.col("_id") == existing)
    assert snap.count() == 0

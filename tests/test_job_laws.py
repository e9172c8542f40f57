"""Laws of whole jobs: schema checks, reruns, views following their tables, keys and samples."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from martkit.plans import movie_exports, movie_mart, movie_reports
from martkit.sources.catalog import write_table
from martkit.sources.tables import SchemaMismatch, read_declared
from tests.conftest import data_dir


def test_declared_schema_mismatch_fails(spark, scratch):
    root = os.path.join(scratch, f"src-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([("tt1", "x", "y")], "tconst STRING, directors STRING, writerz STRING") \
        .write.parquet(os.path.join(root, "title_crew.parquet"))
    with pytest.raises(SchemaMismatch):
        read_declared(spark, root, "title_crew")


def test_staging_rerun_replaces(spark):
    root = data_dir("sf0.001")
    first = {r["table_name"]: r["row_count"] for r in movie_mart.stage_movie_sources(spark, root).collect()}
    movie_mart.stage_movie_sources(spark, root)
    assert spark.table("staging.title_basics").count() == first["title_basics"]


def test_mart_rerun_is_stable_and_clean(spark):
    root = data_dir("sf0.001")
    a = {r["table_name"]: r["row_count"] for r in movie_mart.build_mart(spark, root).collect()}
    b = {r["table_name"]: r["row_count"] for r in movie_mart.build_mart(spark, root).collect()}
    assert a == b
    assert spark.table("mart.principals").groupBy("nconst", "tconst").count().where("count > 1").count() == 0


def test_views_follow_rewritten_mart_tables(spark):
    root = data_dir("sf0.001")
    movie_reports.publish_report_views(spark, root)
    before = spark.table("reports.rating_by_type").count()
    assert before > 0
    title = spark.table("mart.title")
    movies = spark.createDataFrame(title.where(F.col("titleType") == "movie").collect(), title.schema)
    write_table(movies, "mart", "title")
    assert spark.table("reports.rating_by_type").count() == 1


def test_uuid_dimension_laws(spark):
    root = data_dir("sf0.01")
    dim = movie_exports.genre_uuid_dimension(spark, root)
    ids = [r["genre_id"] for r in dim.collect()]
    assert len(ids) == len(set(ids)) and all(len(i) == 36 and i[14] == "4" for i in ids)
    hashed = movie_exports.genre_dimension_job(spark, root)
    assert {r["genre"] for r in dim.collect()} == {r["genre"] for r in hashed.collect()}
    bridge = spark.table("mart.genre_uuid_bridge").join(spark.table("mart.genre_uuid"), "genre_id")
    pairs = movie_exports.genre_pairs(movie_mart.MovieSources(spark, root).title)
    assert sorted(tuple(r) for r in bridge.select("genre", "tconst").collect()) == \
        sorted(tuple(r) for r in pairs.collect())


def test_sample_keeps_its_references(spark):
    root = data_dir("sf0.01")
    credits = movie_exports.sample_consistent_principals(spark, root)
    people = spark.table("mart.names_sample")
    assert people.count() == 500 and credits.count() == 500
    assert credits.join(people, "nconst", "left_anti").count() == 0
    assert credits.groupBy("nconst", "tconst").count().where("count > 1").count() == 0


def test_cluster_settings_include_a_valid_state_store(spark):
    from martkit.config import CLUSTER_SETTINGS

    provider = CLUSTER_SETTINGS["spark.sql.streaming.stateStore.providerClass"]
    assert spark.sparkContext._jvm.java.lang.Class.forName(provider) is not None


def test_title_merge_from_staging_needs_no_shuffle(spark):
    """Staged title tables share their bucketing, so basics, crew and ratings join in place."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        movie_mart.stage_movie_sources(spark, data_dir("sf0.001"))
        title = movie_mart.MovieSources.staged(spark).title
        plan = title._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

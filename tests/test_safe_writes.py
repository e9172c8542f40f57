"""Failed writes leave tables as they were, and rows reach user functions unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martkit.operators.rowmap import map_rows
from martkit.sources.catalog import current_location, read_written, write_bucketed
from martkit.sources.manifest import load_database


def test_failed_reload_keeps_the_old_tables(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/reload/a")
    spark.range(4).write.parquet(f"{scratch}/reload/b")
    paths = {"a": f"{scratch}/reload/a", "b": f"{scratch}/reload/b"}
    load_database(spark, paths, "reload_test")
    with pytest.raises(Exception):
        load_database(spark, {"a": paths["b"], "c": f"{scratch}/reload/missing"}, "reload_test")
    assert read_written(spark, "reload_test", "a").count() == 3
    got = load_database(spark, {"a": paths["b"]}, "reload_test").collect()
    assert [tuple(r) for r in got] == [("a", 4)]
    assert [t.name for t in spark.catalog.listTables("reload_test")] == ["a"]


def test_bucketed_table_is_rebuilt_from_itself_and_survives_a_failure(spark):
    write_bucketed(spark.range(1000), "bucket_test", "t", ["id"], 4)
    table = read_written(spark, "bucket_test", "t")
    write_bucketed(table.where("id < 500"), "bucket_test", "t", ["id"], 4)
    folder = spark._jvm.org.apache.hadoop.fs.Path(current_location(spark, "bucket_test", "t"))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    assert sum(f.getPath().getName().endswith(".parquet") for f in files) == 4
    with pytest.raises(Exception):
        write_bucketed(spark.range(9).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), "bucket_test", "t", ["id"], 4)
    assert read_written(spark, "bucket_test", "t").count() == 500


def test_rows_reach_the_function_unchanged(spark):
    rows = [(9007199254740993,), (None,)]
    got = map_rows(spark.createDataFrame(rows, "n long"), lambda row: [{"n": row["n"]}], "n long").collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)

"""Generic operators on small rows built here, including NULLs and repeats."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from martkit.operators.changes import delete_where, insert_rows, update_where, upsert_rows
from martkit.operators.dedupe import keep_one_per_key
from martkit.operators.integrity import duplicate_keys, key_uniqueness, orphan_counts, violations
from martkit.operators.joins import drop_referenced, keep_referenced, sized_broadcast
from martkit.sources.catalog import publish_snapshot, read_written, write_table
from martkit.sources.delimited import clean_names, read_by_position, read_declared_text


def test_keep_one_per_key_takes_whole_rows_and_is_idempotent(spark):
    rows = [("a", "x", 1, "p"), ("a", "x", 2, "q"), ("a", "x", 1, "p"), ("b", None, 5, None), ("b", None, 3, "z")]
    df = spark.createDataFrame(rows, "k1 STRING, k2 STRING, v BIGINT, w STRING")
    once = keep_one_per_key(df, ["k1", "k2"])
    got = sorted(tuple(r) for r in once.collect())
    assert got == [("a", "x", 1, "p"), ("b", None, 3, "z")]
    assert sorted(tuple(r) for r in keep_one_per_key(once, ["k1", "k2"]).collect()) == got
    assert set(got) <= {tuple(r) for r in rows}


def test_semi_and_anti_partition_the_child(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k STRING")
    parent = spark.createDataFrame([("a",), ("a",), ("c",)], "p STRING")
    kept = keep_referenced(child, "k", parent, "p")
    dropped = drop_referenced(child, "k", parent, "p")
    assert sorted(r[0] for r in kept.collect()) == ["a", "a"]
    assert sorted((r[0] or "") for r in dropped.collect()) == ["", "b"]
    assert kept.count() + dropped.count() == child.count()


def test_null_child_is_orphan_but_not_a_violation(spark):
    child = spark.createDataFrame([("a",), (None,), ("z",)], "k STRING")
    parent = spark.createDataFrame([("a",)], "p STRING")
    assert orphan_counts(child, "k", parent, "p", "r").first()["orphan_rows"] == 2
    assert violations(child, "k", parent, "p", "c").first()["violations"] == 1


def test_duplicate_keys_and_uniqueness_count_null_tuples(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a BIGINT, b BIGINT")
    assert key_uniqueness(df, ["a", "b"], "t").first()["distinct_keys"] == 2
    dup = duplicate_keys(df, ["a", "b"], "t").collect()
    assert [(r["key1"], r["key2"], r["occurrences"]) for r in dup] == [("1", None, 2)]


def test_changes_follow_sql_null_rules(spark):
    t = spark.createDataFrame([(1, 10.0), (2, None), (3, 0.0)], "id BIGINT, price DOUBLE")
    halved = update_where(t, F.col("price") > 0, {"price": F.col("price") / 2})
    assert sorted(tuple(r) for r in halved.collect()) == [(1, 5.0), (2, None), (3, 0.0)]
    kept = delete_where(t, F.col("price") > 1)
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]
    added = insert_rows(t, spark.createDataFrame([(4,)], "id BIGINT"))
    assert added.where("id = 4").first()["price"] is None
    replaced = upsert_rows(t, spark.createDataFrame([(1, 1.0)], "id BIGINT, price DOUBLE"), ["id"])
    assert sorted(tuple(r) for r in replaced.collect()) == [(1, 1.0), (2, None), (3, 0.0)]


def test_sized_broadcast_falls_back_beyond_bound(spark):
    small = spark.range(5)
    assert sized_broadcast(small, 10).count() == 5
    assert sized_broadcast(small, 2).count() == 5


def test_rewrite_replaces_never_appends(spark):
    df = spark.range(3)
    write_table(df, "t_ops", "r")
    write_table(df, "t_ops", "r")
    assert read_written(spark, "t_ops", "r").count() == 3


def test_snapshot_publish_is_all_or_nothing(spark):
    write_table(spark.range(2), "t_snap", "a")
    write_table(spark.range(2), "t_snap", "b")
    bad = spark.range(1).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        publish_snapshot(spark, {"a": spark.range(5), "b": bad}, "t_snap")
    assert read_written(spark, "t_snap", "a").count() == 2
    publish_snapshot(spark, {"a": spark.range(5), "b": spark.range(7)}, "t_snap")
    assert (read_written(spark, "t_snap", "a").count(), read_written(spark, "t_snap", "b").count()) == (5, 7)


def test_table_can_be_rebuilt_from_itself_by_snapshot(spark):
    write_table(spark.range(4), "t_snap", "self")
    current = read_written(spark, "t_snap", "self")
    publish_snapshot(spark, {"self": delete_where(current, F.col("id") < 2)}, "t_snap")
    assert sorted(r[0] for r in read_written(spark, "t_snap", "self").collect()) == [2, 3]


def test_positional_csv_and_unquoted_tsv(spark, scratch):
    folder = os.path.join(scratch, f"files-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    csv = os.path.join(folder, "apps.csv")
    with open(csv, "w") as f:
        f.write('Identifier,Name with spaces,Score\n1,"multi\nline",4.5\n2,,\n')
    got = read_by_position(spark, csv, "id STRING, title STRING, rating DOUBLE", multi_line=True).orderBy("id").collect()
    assert [tuple(r) for r in got] == [("1", "multi\nline", 4.5), ("2", None, None)]
    tsv = os.path.join(folder, "t.tsv")
    with open(tsv, "w") as f:
        f.write('a\tb\n"Open quote\tx\nnext\ty\n')
    rows = read_declared_text(spark, tsv, "a STRING, b STRING").collect()
    assert [tuple(r) for r in rows] == [('"Open quote', "x"), ("next", "y")]
    assert clean_names(["Height_in_cm)", "a b"]) == ["Height_in_cm_", "a_b"]


def test_map_rows_yields_zero_or_more_records(spark):
    from martkit.operators.rowmap import map_rows

    df = spark.createDataFrame([("a,b", 1), ("", 2), (None, 3)], "g STRING, n BIGINT")

    def explode(row):
        for token in (row["g"] or "").split(","):
            if token:
                yield {"token": token, "n": row["n"]}

    got = sorted(tuple(r) for r in map_rows(df, explode, "token STRING, n BIGINT").collect())
    assert got == [("a", 1), ("b", 1)]


def test_hot_keys_are_split_off_and_results_unchanged(spark):
    """A key holding a third of the child joins by broadcast; every join kind gives the plain result."""
    from martkit.operators.joins import flag_referenced, hot_keys

    child = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 0, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 200).cast("string"))).alias("k"), "id")
    parent = spark.createDataFrame([("hot",), ("hot",)] + [(f"k{i}",) for i in range(0, 200, 2)], "p STRING")
    assert "hot" in hot_keys(child, "k", 0.05)
    for fn in (keep_referenced, drop_referenced):
        split = sorted(r["id"] for r in fn(child, "k", parent, "p", hot=0.05).collect())
        plain = sorted(r["id"] for r in fn(child, "k", parent, "p").collect())
        assert split == plain
    flagged = flag_referenced(child, "k", parent, "p", "ok", hot=0.05)
    plain = flag_referenced(child, "k", parent, "p", "ok")
    assert sorted((r["id"], r["ok"]) for r in flagged.collect()) == sorted((r["id"], r["ok"]) for r in plain.collect())
    assert "BroadcastHashJoin" in flagged._jdf.queryExecution().executedPlan().toString()


def test_json_export_registers_with_its_schema(spark):
    from martkit.sources.catalog import export_json

    df = spark.createDataFrame([("a", [1, 2], None)], "k STRING, xs ARRAY<BIGINT>, s STRUCT<v: DOUBLE>")
    export_json(df, "t_json")
    back = spark.table("exports.t_json")
    assert back.schema == df.schema and back.first()["xs"] == [1, 2]
    export_json(df.union(df), "t_json")
    assert spark.table("exports.t_json").count() == 2


def test_inferred_text_types_and_cleans_names(spark, scratch):
    from martkit.sources.delimited import read_inferred_text

    folder = os.path.join(scratch, f"files-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    path = os.path.join(folder, "actors.csv")
    with open(path, "w") as f:
        f.write("Name,Height(in cm)\nAna,170\nBo,\n")
    df = read_inferred_text(spark, path)
    assert df.columns == ["Name", "Height_in_cm_"]
    assert dict(df.dtypes)["Height_in_cm_"] == "int"
    assert sorted((r[0], r[1]) for r in df.collect()) == [("Ana", 170), ("Bo", None)]


def test_manifest_reload_replaces_the_namespace(spark, scratch):
    from martkit.sources.manifest import load_database

    folder = os.path.join(scratch, f"manifest-{uuid.uuid4().hex[:8]}")
    spark.range(3).write.parquet(os.path.join(folder, "a"))
    spark.range(2).write.parquet(os.path.join(folder, "b"))
    first = {r["table_name"]: r["row_count"] for r in
             load_database(spark, {"a": os.path.join(folder, "a"), "b": os.path.join(folder, "b")}, "t_manifest").collect()}
    assert first == {"a": 3, "b": 2}
    again = {r["table_name"]: r["row_count"] for r in
             load_database(spark, {"a": os.path.join(folder, "a")}, "t_manifest").collect()}
    assert again == {"a": 3}
    assert spark.table("t_manifest.a").count() == 3
    assert not spark.catalog.tableExists("t_manifest.b")


def test_rewrites_keep_earlier_versions_on_disk(spark):
    from martkit.sources.catalog import current_location

    write_table(spark.range(2), "t_versions", "v")
    first = current_location(spark, "t_versions", "v")
    write_table(spark.range(5), "t_versions", "v")
    second = current_location(spark, "t_versions", "v")
    assert first != second
    assert spark.read.parquet(first).count() == 2
    assert read_written(spark, "t_versions", "v").count() == 5

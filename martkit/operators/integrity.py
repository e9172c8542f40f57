"""Key and reference checks that scale: every check is an aggregation or a join
against distinct parent keys, with map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import flag_referenced


def duplicate_keys(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """(table_name, key1, key2, occurrences) for every key tuple held by more than one row.

    NULL is a key value; key values are rendered as text.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    key2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    return counted.select(F.lit(table).alias("table_name"), F.col(keys[0]).cast("string").alias("key1"),
                          key2.alias("key2"), "occurrences")


def key_uniqueness(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """(table_name, row_count, distinct_keys, is_unique); a key tuple holding NULL still counts."""
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
    return agg.select(F.lit(table).alias("table_name"), "row_count", "distinct_keys",
                      (F.col("row_count") == F.col("distinct_keys")).alias("is_unique"))


def _rows_per_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(column, _rows, _ok) per distinct child value: its rows, and whether a parent has it.

    Counting before the join leaves one row per value, however many rows hold it.
    """
    per_key = child.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    return flag_referenced(per_key, column, parent, parent_column, "_ok")


def _total(condition: Column | None = None) -> Column:
    rows = F.col("_rows") if condition is None else F.when(condition, F.col("_rows"))
    return F.coalesce(F.sum(rows), F.lit(0))


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """(relationship, child_rows, orphan_rows); a NULL child value is an orphan."""
    return _rows_per_key(child, column, parent, parent_column).agg(
        _total().alias("child_rows"), _total(~F.col("_ok")).alias("orphan_rows")
    ).select(F.lit(name).alias("relationship"), "child_rows", "orphan_rows")


def violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """(constraint_name, violations): non-NULL child values that equal no parent value."""
    bad = F.col(column).isNotNull() & ~F.col("_ok")
    return _rows_per_key(child, column, parent, parent_column).agg(_total(bad).alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations")

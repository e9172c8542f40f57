"""Importing CSV files that describe themselves, with a profile of what was loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.catalog import read_written, write_table
from martkit.sources.delimited import read_self_described

CATALOGUE = "catalogue"


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: its place from 1, name and type, filled rows and distinct values."""
    counts = df.agg(*[count.alias(f"{kind}{i}") for i, c in enumerate(df.columns)
                      for kind, count in (("f", F.count(c)), ("d", F.count_distinct(c)))])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(i + 1).cast("bigint").alias("position"), F.lit(c).alias("column_name"),
                     F.lit(df.schema[c].dataType.simpleString().upper()).alias("column_type"),
                     F.col(f"f{i}").alias("filled"), F.col(f"d{i}").alias("distinct_values")) for i, c in enumerate(df.columns)]
    return counts.select(F.inline(F.array(*rows)))


def import_csv_tables(spark: SparkSession, files: dict[str, str], namespace: str = CATALOGUE) -> DataFrame:
    """Load the CSV files at each path into ``namespace.<table>`` and profile the loaded tables.

    Names and types come from the files alone.  Repeated rows stay.
    """
    for table, path in files.items():
        write_table(read_self_described(spark, path), namespace, table)
    return reduce(DataFrame.unionByName, [column_profile(read_written(spark, namespace, table), table) for table in files])

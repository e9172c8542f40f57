"""Loading the movie files into typed tables, with rows that do not fit set aside.

The missing-value marker becomes NULL, number columns BIGINT and packed lists arrays.
A row with a value that cannot be typed goes whole to ``typed.quarantine`` as JSON,
with its source and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martkit.functions import MISSING, list_tokens, month_number, release_date
from martkit.sources.catalog import append_table, ensure_namespace, write_table
from martkit.sources.tables import Sources

TYPED = "typed"

#: Text columns that hold numbers, and those that hold comma-separated lists, by source.
NUMBERS = {
    "title_basics": ["startYear", "endYear", "runtimeMinutes"],
    "title_crew": [],
    "title_episode": ["seasonNumber", "episodeNumber"],
    "name_basics": ["birthYear", "deathYear"],
    "bollywood_films": [],
}
LISTS = {
    "title_basics": ["genres"],
    "title_crew": ["directors", "writers"],
    "name_basics": ["primaryProfession", "knownForTitles"],
}

REPORT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("loaded", LongType()),
                            StructField("rejected", LongType())])


def _wrong_number(column: str) -> Column:
    c = F.col(column)
    return c.isNotNull() & (~c.rlike(r"\A[0-9]+\z") | c.try_cast("bigint").isNull())


def typed_rows(rows: DataFrame, numbers: list[str], lists: list[str]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected rows as reason and JSON text).

    Rows with the columns Year, Release_Month and Release_Date gain the date ``released``.
    """
    text = [name for name, kind in rows.dtypes if kind == "string"]
    known = rows.select(F.struct(*rows.columns).alias("_row"), *[
        F.when(F.col(c) != MISSING, F.col(c)).alias(c) if c in text else F.col(c) for c in rows.columns])
    reasons = [F.when(_wrong_number(c), F.lit(f"{c} is no number")) for c in numbers]
    dated = {"Year", "Release_Month", "Release_Date"} <= set(rows.columns)
    if dated:
        month = month_number("Release_Month")
        day = release_date("Year", month, "Release_Date")
        given = F.col("Year").isNotNull() & month.isNotNull() & F.col("Release_Date").isNotNull()
        reasons += [F.when(F.col("Release_Month").isNotNull() & month.isNull(), F.lit("unknown month")),
                    F.when(given & day.isNull(), F.lit("no such day"))]
    checked = known.withColumn("_reason", F.coalesce(*reasons, F.lit(None).cast("string")))
    columns = [F.col(c).try_cast("bigint").alias(c) if c in numbers
               else list_tokens(c).alias(c) if c in lists else F.col(c) for c in rows.columns]
    typed = checked.where("_reason is null").select(*columns, *([day.alias("released")] if dated else []))
    rejected = checked.where("_reason is not null").select(
        F.col("_reason").alias("reason"), F.to_json("_row", {"ignoreNullFields": "false"}).alias("row"))
    return typed, rejected


def _append(rows: DataFrame, table: str) -> int:
    """Append to the table, created when missing; return the rows added."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(f"`{TYPED}`.`{table}`"):
        write_table(spark.createDataFrame([], rows.schema), TYPED, table)
    return append_table(rows, TYPED, table, count=True)


def typed_movie_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the movie files to their typed tables; report rows loaded and rejected per table."""
    ensure_namespace(spark, TYPED)
    sources, report = Sources(spark, root), []
    for name, numbers in NUMBERS.items():
        typed, rejected = typed_rows(sources[name], numbers, LISTS.get(name, []))
        rejected = rejected.select(F.lit(name).alias("source"), "reason", "row")
        report.append((name, _append(typed, name), _append(rejected, "quarantine")))
    return spark.createDataFrame(report, REPORT_SCHEMA)

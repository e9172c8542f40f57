"""Consecutive numbers for the rows of a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.joins import sized_broadcast
from martkit.sources.scratch import stored


def number_rows(df: DataFrame, *order: str | Column, name: str = "number", first: int = 0) -> DataFrame:
    """``df`` with a column ``name`` that counts its rows from ``first`` in the given order.

    Rows are dealt by ranges and counted within them; one row per range then says at which
    number it starts, so no task sees more than its range.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    rows = stored(rows, "numbered").withColumn("_range", F.shiftright("_at", 33))
    ranges = rows.groupBy("_range").agg(F.min("_at").alias("_low"), F.count("*").alias("_n"))
    ranges = ranges.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n") - F.col("_low") + first).alias("_shift"))
    return rows.join(sized_broadcast(ranges), "_range").withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")

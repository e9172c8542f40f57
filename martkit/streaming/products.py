"""Streaming jobs over the product export: the current collection and daily changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.catalog import write_table, read_written
from martkit.sources.feeds import read_feed
from martkit.sources.tables import FOOD_PRODUCTS
from martkit.streaming.upsert import drain

SECONDS_PER_DAY = 86400


def products_current(spark: SparkSession, root: str) -> DataFrame:
    """Keep one current document per _id from the export read as a stream.

    The greatest (has time, time, fields) struct per _id wins, so a late row never
    replaces a newer version and ties resolve the same way on every run.  The
    result is published as ``products.current``.
    """
    feed = read_feed(spark, root, "food_products", FOOD_PRODUCTS)
    t = F.col("last_modified_t")
    fields = [c for c in feed.columns if c != "_id"]

    def newest(batch: DataFrame) -> DataFrame:
        return batch.groupBy("_id").agg(F.max(F.struct(t.isNotNull().alias("_known"), t.alias("_t"), *fields)).alias("doc"))

    current = drain(spark, "products_current", root, feed, newest).combined(["_id"], F.max("doc").alias("doc"))
    write_table(current.select("_id", *[F.col("doc")[c].alias(c) for c in fields]), "products", "current")
    return read_written(spark, "products", "current")


def product_changes_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Modifications per UTC day, late rows counted in their own day.

    Counts are kept per (day, _id) so that distinct ids per day stay exact.  There
    is no watermark, so no row is ever dropped for lateness.
    """
    t = F.col("last_modified_t")
    day = F.date_from_unix_date(F.floor(t / SECONDS_PER_DAY).cast("int"))

    def count(batch: DataFrame) -> DataFrame:
        return batch.where(t.isNotNull()).groupBy(day.alias("day"), "_id").agg(F.count(F.lit(1)).alias("changes"))

    feed = read_feed(spark, root, "food_products", FOOD_PRODUCTS)
    per_id = drain(spark, "product_changes_per_day", root, feed, count).combined(["day", "_id"], F.sum("changes").alias("changes"))
    return per_id.groupBy("day").agg(F.sum("changes").alias("changes"), F.count(F.lit(1)).alias("distinct_ids"))

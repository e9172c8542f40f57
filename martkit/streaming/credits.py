"""Streaming deduplication of the credit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.feeds import read_feed
from martkit.sources.tables import MOVIE_SOURCES
from martkit.streaming.upsert import drain


def credits_stream_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per (nconst, tconst) with the number of raw rows holding it.

    Rows are counted per pair, not per person, so a person with a large share of
    all rows spreads over every partition.
    """
    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy("nconst", "tconst").agg(F.count(F.lit(1)).alias("credits"))

    feed = read_feed(spark, root, "title_principals", MOVIE_SOURCES["title_principals"])
    log = drain(spark, "credits_stream_dedupe", root, feed, count)
    return log.combined(["nconst", "tconst"], F.sum("credits").alias("credits"))

"""Title ratings kept current from the feed of single votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.catalog import read_written, write_table
from martkit.sources.feeds import read_feed
from martkit.streaming.upsert import drain

VOTES = "uconst STRING, tconst STRING, rating BIGINT, voted_at BIGINT"


def latest_votes(votes: DataFrame) -> DataFrame:
    """Each voter's vote on a title that counts: the latest, of equals the highest; ratings outside 1 to 10 never do."""
    valid = votes.where(F.col("rating").between(1, 10))
    return valid.groupBy("uconst", "tconst").agg(F.max(F.struct("voted_at", "rating")).alias("vote"))


def mean_ratings(votes: DataFrame) -> DataFrame:
    """Mean rating and number of votes per title, from the votes that count."""
    return votes.groupBy("tconst").agg(F.avg("vote.rating").alias("averageRating"), F.count(F.lit(1)).alias("numVotes"))


def live_title_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and vote count per title, each voter counted once with the latest vote.

    Of votes at the same time the highest counts, so neither order nor repeated
    delivery changes a rating.  The result is published as ``ratings.live``.
    """
    log = drain(spark, "live_title_ratings", root, read_feed(spark, root, "title_votes", VOTES), latest_votes)
    votes = log.combined(["uconst", "tconst"], F.max("vote").alias("vote"))
    write_table(mean_ratings(votes), "ratings", "live")
    return read_written(spark, "ratings", "live")

"""How much of the differences between title ratings each factor explains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import MISSING, list_tokens
from martkit.plans.title_links import PERFORMERS
from martkit.sources.scratch import stored
from martkit.sources.tables import Sources, read_table
from martkit.streaming.ratings import latest_votes, mean_ratings

FACTORS = ("type", "genre", "region", "director", "cast", "episodes")
#: Ratings are taken relative to the middle of their scale, which keeps sums of squares small.
CENTRE = 5.5


def explained_variance(pairs: DataFrame, factors: tuple[str, ...]) -> DataFrame:
    """Share of the variance of ratings that the values of each factor explain, adjusted for their number.

    ``pairs`` has a row per factor, value and title, with the title's rating.  Over n pairs
    with g values, W is the sum of squares around the values' means and T that around the
    common mean; explained is 1 - (W / (n - g)) / (T / (n - 1)).  It is NULL if n = g or all
    ratings are equal.  A factor without pairs has zeros.

    Spread within a value comes from Spark's variance, which merges partial means; only the
    small table of values is read again for the spread between them.
    """
    rating = F.col("rating") - CENTRE
    values = pairs.groupBy("factor", "value").agg(F.count("*").alias("n"), F.avg(rating).alias("mean"), F.var_pop(rating).alias("spread"),
                                                  F.min("rating").alias("low"), F.max("rating").alias("high"))
    sums = values.groupBy("factor").agg(
        F.sum("n").alias("n"), F.count("*").alias("value_count"), F.sum(F.col("n") * F.col("spread")).alias("within"),
        (F.sum(F.col("n") * F.col("mean") ** 2) - F.sum(F.col("n") * F.col("mean")) ** 2 / F.sum("n")).alias("between"),
        (F.min("low") == F.max("high")).alias("equal"))
    titles = pairs.select("factor", "tconst").distinct().groupBy("factor").agg(F.count("*").alias("titles"))
    share = 1 - (F.col("within") / (F.col("n") - F.col("value_count"))) / ((F.col("within") + F.col("between")) / (F.col("n") - 1))
    known = pairs.sparkSession.createDataFrame([(f,) for f in factors], "factor STRING")
    return known.join(sums, "factor", "left").join(titles, "factor", "left").select(
        "factor", F.coalesce("titles", F.lit(0)).alias("titles"), F.coalesce("value_count", F.lit(0)).alias("value_count"),
        F.when((F.col("n") > F.col("value_count")) & ~F.col("equal"), share).alias("explained"))


def factor_values(s: Sources, ratings: DataFrame) -> DataFrame:
    """The values of every factor for each rated title; unknown ones are left out."""
    titles = stored(s["title_basics"].join(ratings, "tconst").select("tconst", "titleType", "genres", F.col("averageRating").alias("rating")), "rated")
    rated = titles.select("tconst", "rating")
    episodes = s["title_episode"].groupBy(F.col("parentTconst").alias("tconst")).count()
    found = {
        "type": titles.select("tconst", "rating", F.col("titleType").alias("value")),
        "genre": titles.select("tconst", "rating", F.explode(F.array_distinct(list_tokens("genres"))).alias("value")),
        "region": s["title_akas"].select(F.col("titleId").alias("tconst"), F.col("region").alias("value")).distinct().join(rated, "tconst"),
        "director": s["title_crew"].select("tconst", F.explode(list_tokens("directors")).alias("value")).distinct().join(rated, "tconst"),
        "cast": s["title_principals"].where(F.col("category").isin(*PERFORMERS)).select("tconst", F.col("nconst").alias("value")).distinct().join(rated, "tconst"),
        "episodes": episodes.select("tconst", F.col("count").cast("string").alias("value")).join(rated, "tconst"),
    }
    parts = [df.where(F.col("value") != MISSING).select(F.lit(name).alias("factor"), "value", "tconst", "rating") for name, df in found.items()]
    return reduce(DataFrame.unionByName, parts)


def rating_factors(spark: SparkSession, root: str) -> DataFrame:
    """Explained share of rating differences for type, genre, region, director, cast and number of episodes."""
    ratings = mean_ratings(latest_votes(read_table(spark, root, "title_votes")))
    return explained_variance(stored(factor_values(Sources(spark, root), ratings), "factors"), FACTORS)

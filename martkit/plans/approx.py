"""Approximate aggregates over the movie tables: distinct people and rating quantiles.

Both are sketches merged across partitions (HyperLogLog++ and a quantile
summary), so a hot category or type costs one small sketch per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.config import checkpoint_root
from martkit.operators.joins import sized_broadcast
from martkit.plans.movie_mart import MovieSources

#: Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
#: Below this estimate a category is recounted exactly; far above the sketch's error at 1000.
EXACT_BELOW = 2000
#: Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def people_per_category(principals: DataFrame) -> DataFrame:
    """Exact credits and estimated distinct people per category; small categories exact.

    The sketch result (one row per category) is checkpointed, and categories it
    estimates below ``EXACT_BELOW`` are recounted with an exact two-stage
    distinct over just their rows, so no category under a thousand people is
    ever approximate.
    """
    checkpoint_root(principals.sparkSession)
    sketch = principals.groupBy("category").agg(
        F.count(F.lit(1)).alias("credits"),
        F.approx_count_distinct("nconst", rsd=DISTINCT_RSD).alias("approx_people"),
    ).checkpoint()
    small = sized_broadcast(sketch.where(F.col("approx_people") < EXACT_BELOW).select(F.col("category").alias("_c")))
    rows = principals.join(small, principals["category"].eqNullSafe(small["_c"]), "left_semi")
    exact = (rows.where(F.col("nconst").isNotNull()).select("category", "nconst").distinct()
             .groupBy("category").agg(F.count(F.lit(1)).alias("_exact")).withColumnRenamed("category", "_c"))
    joined = sketch.join(exact, sketch["category"].eqNullSafe(exact["_c"]), "left")
    return joined.select("category", "credits",
                         F.coalesce("_exact", "approx_people").cast("bigint").alias("approx_people"))


def approx_people_per_category(spark: SparkSession, root: str) -> DataFrame:
    return people_per_category(MovieSources(spark, root).raw("title_principals"))


def rating_quantiles(title: DataFrame) -> DataFrame:
    rated = title.where(F.col("averageRating").isNotNull())
    agg = rated.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("averageRating", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("titleType", "rated", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return rating_quantiles(MovieSources(spark, root).title)

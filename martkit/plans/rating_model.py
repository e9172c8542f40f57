"""Predicting a title's average rating, trained on rated titles and applied to unrated ones.

Features come from the title itself (type, genres, start year, runtime)
and from its credited people: how many there are, and the mean rating of each
person's other rated titles (leave-one-out, so a rated title never sees its own
rating).  Titles whose
people have no other rated title get the mean rating there, and a flag.  The model is
a regularised linear regression from Spark ML: its error is measured on a held-out
part, then it is fitted again on all rated titles.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.config import checkpoint_root
from martkit.functions import list_tokens
from martkit.operators.joins import HOT_SHARE, hot_keys, split_hot_join
from martkit.plans.movie_mart import MART, MovieSources
from martkit.sources.catalog import read_written, write_table

log = logging.getLogger(__name__)

NUMERIC = ["start_year", "year_known", "runtime", "runtime_known", "people",
           "people_rating", "people_rating_known", "people_rated"]


def people_features(title: DataFrame, principals: DataFrame) -> DataFrame:
    """Per title: credited people and the mean leave-one-out rating of those people.

    Credits are (person, title) pairs; each person's rating sum and count over
    rated titles is one aggregation, joined back to the pairs.  A skewed person
    (an archive credit on a tenth of all rows) is split off and joined by
    broadcast; the aggregations are partial, so no person's credits meet in one task.
    """
    pairs = principals.select("nconst", "tconst").distinct()
    rated = title.select("tconst", "averageRating")
    credit = pairs.join(rated, "tconst")
    per_person = (credit.where(F.col("averageRating").isNotNull()).groupBy("nconst")
                  .agg(F.sum("averageRating").alias("s"), F.count(F.lit(1)).alias("n")))
    stats = per_person.withColumnRenamed("nconst", "_person")
    hot = hot_keys(principals, "nconst", HOT_SHARE)
    with_person = split_hot_join(credit, "nconst", stats, "_person", "left", hot).drop("_person")
    own = F.col("averageRating")
    loo_sum = F.when(own.isNotNull(), F.col("s") - own).otherwise(F.col("s"))
    loo_n = F.when(own.isNotNull(), F.col("n") - 1).otherwise(F.col("n"))
    loo = F.when(loo_n > 0, loo_sum / loo_n)
    return with_person.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("people"),
        F.avg(loo).alias("people_rating"),
        F.count(loo).alias("people_rated"))


def feature_frame(title: DataFrame, principals: DataFrame) -> DataFrame:
    people = people_features(title, principals)
    base = title.select(
        "tconst", "titleType", "primaryTitle", "averageRating",
        F.coalesce("titleType", F.lit("unknown")).alias("type"),
        F.when(F.col("genres").isNull(), F.array()).otherwise(list_tokens("genres")).alias("genre_tokens"),
        F.col("startYear").cast("double").alias("start_year"),
        (F.col("startYear") > 0).cast("double").alias("year_known"),
        F.col("runtimeMinutes").cast("double").alias("runtime"),
        (F.col("runtimeMinutes") > 0).cast("double").alias("runtime_known"),
    )
    joined = base.join(people, "tconst", "left")
    mean = title.agg(F.avg("averageRating")).first()[0] or 0.0
    return joined.select(
        *[c for c in joined.columns if c not in ("people", "people_rating", "people_rated")],
        F.coalesce("people", F.lit(0)).cast("double").alias("people"),
        F.coalesce("people_rating", F.lit(mean)).alias("people_rating"),
        F.col("people_rating").isNotNull().cast("double").alias("people_rating_known"),
        F.coalesce("people_rated", F.lit(0)).cast("double").alias("people_rated"),
    )


#: Regularisation strengths tried on the validation split.
REG_PARAMS = [0.01, 0.1, 1.0, 10.0]


def rating_pipeline(seed: int = 7, reg: float | None = None) -> Pipeline:
    """Features and regression; its strength of regularisation is tuned unless given as ``reg``."""
    regression = LinearRegression(featuresCol="features", labelCol="averageRating", elasticNetParam=0.0,
                                  standardization=True, solver="l-bfgs")
    grid = ParamGridBuilder().addGrid(regression.regParam, REG_PARAMS).build()
    tuned = TrainValidationSplit(
        estimator=regression, estimatorParamMaps=grid, trainRatio=0.8, seed=seed, parallelism=len(REG_PARAMS),
        evaluator=RegressionEvaluator(labelCol="averageRating", predictionCol="prediction", metricName="rmse"))
    if reg is not None:
        tuned = regression.setRegParam(reg)
    return Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_tokens", outputCol="genre_vec", binary=True, minDF=1.0),
        VectorAssembler(inputCols=["type_vec", "genre_vec", *NUMERIC], outputCol="features"),
        tuned,
    ])


@dataclass
class RatingModel:
    model: PipelineModel
    holdout_rmse: float
    baseline_rmse: float


def train(features: DataFrame, seed: int = 7, holdout: float = 0.2) -> RatingModel:
    """Fit on all rated titles; report RMSE on a held-out split, by a fit without it, against predicting the mean."""
    rated = features.where(F.col("averageRating").isNotNull())
    train_df, test_df = rated.randomSplit([1 - holdout, holdout], seed=seed)
    model = rating_pipeline(seed).fit(train_df)
    evaluator = RegressionEvaluator(labelCol="averageRating", predictionCol="prediction", metricName="rmse")
    rmse = evaluator.evaluate(model.transform(test_df))
    mean = train_df.agg(F.avg("averageRating")).first()[0]
    baseline = evaluator.evaluate(test_df.withColumn("prediction", F.lit(mean)))
    log.info("rating model holdout rmse %.4f (mean predictor %.4f)", rmse, baseline)
    reg = model.stages[-1].bestModel.getRegParam()
    return RatingModel(rating_pipeline(seed, reg).fit(rated), rmse, baseline)


def rating_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Train on rated titles and score every unrated title; the scores are written to the mart.

    The feature frame joins titles, credits and per-person aggregates; fitting
    runs many jobs over it, so it is checkpointed once (cutting the lineage)
    and every fit and evaluation scans the checkpoint instead of re-joining.
    """
    checkpoint_root(spark)
    m = MovieSources(spark, root)
    features = feature_frame(m.title, m.raw("title_principals")).checkpoint()
    fitted = train(features)
    unrated = features.where(F.col("averageRating").isNull())
    scored = fitted.model.transform(unrated).select(
        "tconst", "titleType", "primaryTitle", F.col("prediction").alias("predicted_rating"))
    write_table(scored, MART, "rating_predictions")
    return read_written(spark, MART, "rating_predictions")

"""Linking the regional catalogue to the film database, and people to each other over shared titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import list_tokens, match_text
from martkit.operators.influence import influence
from martkit.operators.joins import keep_referenced
from martkit.operators.reach import busiest, distances
from martkit.sources.tables import Sources

#: Credit categories of people who perform in a title.
PERFORMERS = ("actor", "actress")


def match_titles(films: DataFrame, basics: DataFrame, akas: DataFrame) -> DataFrame:
    """The most likely movie for each distinct (Title, Year) of ``films``, and how many movies are candidates.

    A movie is a candidate if its primary, original or any alternative title has the film's
    match text.  The one whose start year is nearest wins; a movie without year comes last,
    and equals, or all if the film has no year, go to the smallest id.

    Candidates are first counted per match text and start year, so a title that many films
    and many movies share costs a row per year and not one per pair.
    """
    films = films.select("Title", "Year", match_text("Title").alias("text")).where("text <> ''").distinct()
    movies = basics.where("titleType = 'movie'").select("tconst", F.col("startYear").try_cast("bigint").alias("start"), "primaryTitle", "originalTitle")
    names = movies.select("tconst", F.explode(F.array("primaryTitle", "originalTitle")).alias("name"))
    names = names.unionByName(akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("name"))).select("tconst", match_text("name").alias("text"))
    # most titles have no namesake in the catalogue and go before anything is shuffled by title
    names = keep_referenced(names, "text", films, "text").distinct()
    years = names.join(movies.select("tconst", "start"), "tconst").groupBy("text", "start").agg(F.min("tconst").alias("tconst"), F.count("*").alias("n"))

    gap = F.abs(F.col("start") - F.col("Year"))
    order = F.struct((F.col("Year").isNotNull() & F.col("start").isNull()).alias("late"), F.coalesce(gap, F.lit(0)).alias("near"), F.col("tconst"), gap.alias("gap"))
    found = films.join(years, "text").groupBy("Title", "Year").agg(F.min(order).alias("best"), F.sum("n").alias("candidates"))
    return found.select("Title", "Year", F.col("best.tconst").alias("tconst"), F.col("best.gap").alias("year_gap"), "candidates")


def catalogue_title_match(spark: SparkSession, root: str) -> DataFrame:
    """Each film of the regional catalogue with its most likely movie in the film database."""
    s = Sources(spark, root)
    return match_titles(s["bollywood_films"], s["title_basics"], s["title_akas"])


def costar_distance(spark: SparkSession, root: str) -> DataFrame:
    """Steps over shared titles that separate every performer from the one with the most titles."""
    credits = Sources(spark, root)["title_principals"].where(F.col("category").isin(*PERFORMERS)).select("nconst", "tconst")
    return distances(credits, "nconst", "tconst", busiest(credits, "nconst", "tconst"))


def person_influence(spark: SparkSession, root: str) -> DataFrame:
    """Influence of each person: who stands behind the titles that other influential people are known for."""
    s = Sources(spark, root)
    credits = s["title_principals"].select(F.col("nconst").alias("member"), F.col("tconst").alias("group"))
    known = s["name_basics"].select(F.col("nconst").alias("member"), F.explode(list_tokens("knownForTitles")).alias("group"))
    people = s["name_basics"].select(F.col("nconst").alias("member")).unionByName(credits.select("member"))
    return influence(people, known, credits).withColumnRenamed("member", "nconst")

"""One self-contained document per title, for lookup by id without joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import MISSING, list_tokens, sentinel_to_long
from martkit.plans.movie_mart import MovieSources
from martkit.sources.catalog import export_json, read_written, write_table

COLLECTION = "title_documents"


def _parts(column: str) -> Column:
    """The distinct parts of a packed list in list order; none for a missing list."""
    known = F.when(F.col(column) != MISSING, F.array_distinct(list_tokens(column)))
    return F.coalesce(known, F.array().cast("array<string>"))


def _people(crew: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """(tconst, directors, credits): people of each title with their names.

    Directors and credits meet the names in one join.
    """
    directing = crew.select("tconst", F.posexplode(_parts("directors")).alias("place", "nconst"))
    directing = directing.groupBy("tconst", "nconst").agg(F.min("place").cast("bigint").alias("place"))
    credited = principals.groupBy("tconst", "nconst", "category").agg(F.min("ordering").alias("place"))
    both = directing.select("tconst", F.lit(True).alias("directs"), "place", "nconst", F.lit(None).cast("string").alias("category"))
    both = both.unionByName(credited.select("tconst", F.lit(False).alias("directs"), "place", "nconst", "category"))
    named = names.select("nconst", F.when(F.col("primaryName") != MISSING, F.col("primaryName")).alias("name"))
    person = F.struct("place", "nconst", "category", "name")
    people = both.join(named, "nconst", "left").groupBy("tconst").agg(
        F.array_sort(F.collect_list(F.when(F.col("directs"), person))).alias("directors"),
        F.array_sort(F.collect_list(F.when(~F.col("directs"), person))).alias("credits"))
    return people.select(
        "tconst",
        F.transform("directors", lambda p: F.struct(p["nconst"].alias("id"), p["name"].alias("name"))).alias("directors"),
        F.transform("credits", lambda p: F.struct(p["nconst"].alias("id"), p["name"].alias("name"), p["category"].alias("category"))).alias("credits"))


def build_documents(basics: DataFrame, ratings: DataFrame, crew: DataFrame, principals: DataFrame,
                    akas: DataFrame, names: DataFrame) -> DataFrame:
    """Each title with its rating, genres, directors, credits and aliases; no array is NULL."""
    people = _people(crew, principals, names)
    aliases = akas.groupBy(F.col("titleId").alias("tconst")).agg(F.array_sort(F.collect_set("title")).alias("aliases"))
    joined = basics.join(ratings, "tconst", "left").join(people, "tconst", "left").join(aliases, "tconst", "left")

    def filled(name: str, value: Column | None = None) -> Column:
        value = F.col(name) if value is None else value
        return F.coalesce(value, F.array().cast(joined.schema[name].dataType)).alias(name)

    return joined.select(
        F.col("tconst").alias("id"), F.col("primaryTitle").alias("title"), F.col("titleType").alias("type"),
        F.when(F.col("startYear") != MISSING, sentinel_to_long("startYear")).alias("start_year"),
        F.col("averageRating").alias("rating"), F.col("numVotes").alias("votes"),
        _parts("genres").alias("genres"), filled("directors"), filled("credits"),
        filled("aliases", F.filter("aliases", lambda a: ~a.eqNullSafe(F.col("primaryTitle")))))


def title_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write a document per title to the JSON-lines collection and return this run's documents.

    A document whose id the collection has already replaces the old one; others stay.
    """
    m = MovieSources(spark, root)
    write_table(build_documents(m.raw("title_basics"), m.raw("title_ratings"), m.raw("title_crew"),
                                m.raw("title_principals"), m.raw("title_akas"), m.raw("name_basics")), "documents", "titles")
    fresh = read_written(spark, "documents", "titles")
    collection = fresh
    if spark.catalog.tableExists(f"exports.{COLLECTION}"):
        collection = spark.table(f"exports.{COLLECTION}").join(fresh.select("id"), "id", "left_anti").unionByName(fresh)
    export_json(collection, COLLECTION)
    return fresh

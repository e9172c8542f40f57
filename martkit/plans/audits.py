"""Integrity audits of the movie tables and of the conformed extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.integrity import duplicate_keys, key_uniqueness, orphan_counts
from martkit.plans.movie_exports import actor_names, actress_names, film_dates, genre_bridge, genre_dimension, person_names
from martkit.plans.movie_mart import MovieSources
from martkit.functions import MISSING
from martkit.operators.joins import drop_referenced, flag_referenced

#: Declared key of each raw movie table.
MOVIE_KEYS = {
    "title_basics": ["tconst"],
    "title_akas": ["titleId", "ordering"],
    "title_principals": ["nconst", "tconst"],
    "title_episode": ["tconst", "parentTconst"],
    "name_basics": ["nconst"],
    "bollywood_films": ["Title", "Director"],
    "bollywood_actors": ["Name"],
    "bollywood_actress": ["Name"],
}

#: References between raw movie tables: (name, child, column, parent, parent column).
MOVIE_REFERENCES = [
    ("principals_nconst", "title_principals", "nconst", "name_basics", "nconst"),
    ("principals_tconst", "title_principals", "tconst", "title_basics", "tconst"),
    ("crew_tconst", "title_crew", "tconst", "title_basics", "tconst"),
    ("ratings_tconst", "title_ratings", "tconst", "title_basics", "tconst"),
    ("episode_tconst", "title_episode", "tconst", "title_basics", "tconst"),
    ("episode_parent", "title_episode", "parentTconst", "title_basics", "tconst"),
    ("akas_titleid", "title_akas", "titleId", "title_basics", "tconst"),
    ("actress_debut", "bollywood_actress", "Debut_aslead_role", "bollywood_films", "Title"),
]


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    parts = [duplicate_keys(m.raw(t), keys, t) for t, keys in MOVIE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def key_uniqueness_report(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    parts = [key_uniqueness(m.raw(t), keys, t) for t, keys in MOVIE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    parts = [orphan_counts(m.raw(child), col, m.raw(parent), pcol, name)
             for name, child, col, parent, pcol in MOVIE_REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def derived_output_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys in the conformed extracts, and actresses whose debut film is missing."""
    m = MovieSources(spark, root)
    actors = actor_names(m.raw("bollywood_actors"))
    actresses = actress_names(m.raw("bollywood_actress"), m.raw("bollywood_films"))
    films = film_dates(m.films)
    checks = [
        ("actors_name", actors, ["firstName", "lastName"]),
        ("actresses_name", actresses, ["firstName", "lastName"]),
        ("films_key", films, ["Title", "Director"]),
        ("names_key", person_names(m.raw("name_basics")), ["nconst"]),
        ("bridge_key", genre_bridge(m.title), ["genre_id", "tconst"]),
        ("genre_key", genre_dimension(m.title), ["genre_id"]),
    ]
    parts = [
        duplicate_keys(df, keys, name).agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(name).alias("check_name"), "violations")
        for name, df, keys in checks
    ]
    orphans = drop_referenced(actresses, "Debut_aslead_role", films, "Title")
    parts.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                 .select(F.lit("actress_orphans").alias("check_name"), "violations"))
    return reduce(DataFrame.unionByName, parts)


def known_for_dangling(spark: SparkSession, root: str) -> DataFrame:
    """People whose known-for list names title ids that no title has: listed and dangling counts.

    The packed list is exploded (the missing marker names nothing) and checked
    with an anti join against the distinct title ids; counts are then
    aggregated per person.
    """
    m = MovieSources(spark, root)
    listed = (m.raw("name_basics").where(F.col("knownForTitles") != F.lit(MISSING))
              .select("nconst", F.explode(F.split("knownForTitles", ",", -1)).alias("tconst"))
              .where(F.col("tconst") != ""))
    flagged = flag_referenced(listed, "tconst", m.raw("title_basics"), "tconst", "_known")
    per_person = flagged.groupBy("nconst").agg(F.count(F.lit(1)).alias("listed"),
                                               F.count_if(~F.col("_known")).alias("dangling"))
    return per_person.where(F.col("dangling") > 0).orderBy(F.desc("dangling"), "nconst")

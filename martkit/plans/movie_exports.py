"""Conformed extracts of the movie warehouse, each written as a table and a JSON-lines copy.

Names are split into first and last name, catalogue films get month numbers,
calendar dates and a sortable day ordinal, and the packed genre list is
normalised into a genre dimension and a genre/title bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.config import export_path
from martkit.functions import (
    content_key,
    day_ordinal,
    first_and_last_name,
    first_and_second_name,
    list_tokens,
    month_number,
    release_date,
    sentinel_to_long,
)
from martkit.operators.joins import keep_referenced, sized_broadcast
from martkit.plans.movie_mart import MART, MovieSources
from martkit.sources.catalog import (
    read_written,
    new_run_folder,
    write_json_lines,
    write_table,
    write_table_and_json,
)

# --- frames --------------------------------------------------------------------------------


def actor_names(actors: DataFrame) -> DataFrame:
    """firstName, second token as lastName (or the marker), height; one row per input row."""
    first, second = first_and_second_name("Name")
    return actors.select(first.alias("firstName"), second.alias("lastName"), "Height_in_cm_")


def actress_names(actress: DataFrame, films: DataFrame) -> DataFrame:
    """Actresses whose debut is a catalogue title, repeated rows dropped, names split."""
    known = keep_referenced(actress, "Debut_aslead_role", films, "Title")
    unique = known.select("Name", "Height_in_cm_", "Debut_aslead_role").distinct()
    first, second = first_and_second_name("Name")
    return unique.select(first.alias("firstName"), second.alias("lastName"),
                         "Height_in_cm_", "Debut_aslead_role")


def person_names(names: DataFrame) -> DataFrame:
    """nconst, first token, final token as lastName, typed birth and death years."""
    first, last = first_and_last_name("primaryName")
    return names.select(
        "nconst", first.alias("firstName"), last.alias("lastName"),
        sentinel_to_long("birthYear").alias("birthYear"),
        sentinel_to_long("deathYear").alias("deathYear"),
    )


def film_dates(films: DataFrame) -> DataFrame:
    """Month number, calendar release date and day ordinal of deduplicated films."""
    month = month_number("Release_Month")
    return films.select(
        "Title", "Director",
        month.alias("Release_Month"),
        release_date("Year", month, "Release_Date").alias("Release_Date"),
        day_ordinal("Year", month, "Release_Date").alias("Numerical_Date"),
    )


def genre_pairs(title: DataFrame) -> DataFrame:
    """One (genre, tconst) row per comma-separated token of each title's genres.

    Tokens are not trimmed or deduplicated; the missing marker is a token, and an
    empty list is one empty token.  Explode keeps the title's partitioning.
    """
    return title.select(F.explode(list_tokens("genres")).alias("genre"), "tconst")


def genre_dimension(title: DataFrame) -> DataFrame:
    """Distinct genre tokens keyed by the SHA-1 of the token."""
    tokens = genre_pairs(title).select("genre").distinct()
    return tokens.select(content_key("genre").alias("genre_id"), "genre")


def genre_bridge(title: DataFrame) -> DataFrame:
    """(genre_id, tconst) per token occurrence; the hash key needs no dimension lookup."""
    return genre_pairs(title).select(content_key("genre").alias("genre_id"), "tconst")


# --- jobs ----------------------------------------------------------------------------------


def actor_name_split(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    return write_table_and_json(actor_names(m.raw("bollywood_actors")), MART, "actors", "actors")


def actress_debut_names(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    frame = actress_names(m.raw("bollywood_actress"), m.raw("bollywood_films"))
    return write_table_and_json(frame, MART, "actresses", "actresses")


def person_name_split(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    return write_table_and_json(person_names(m.raw("name_basics")), MART, "names", "names")


def film_release_dates(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    return write_table_and_json(film_dates(m.films), MART, "films", "films")


def genre_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    write_table(genre_dimension(MovieSources(spark, root).title), MART, "genre")
    return read_written(spark, MART, "genre")


def genre_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    write_table(genre_bridge(MovieSources(spark, root).title), MART, "genre_bridge")
    return read_written(spark, MART, "genre_bridge")


def genre_uuid_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Genre dimension keyed by random UUIDs, written once and then reused.

    Random ids change if Spark recomputes them, so the dimension is written
    first and the bridge joins the written ids; the JSON copy is made from the
    written table as well.
    """
    pairs = genre_pairs(MovieSources(spark, root).title)
    dim = pairs.select("genre").distinct().select(F.expr("uuid()").alias("genre_id"), "genre")
    written = write_table_and_json(dim, MART, "genre_uuid", "genre_uuid")
    ids = sized_broadcast(written)
    bridge = pairs.join(ids, "genre").select("genre_id", "tconst")
    write_table(bridge, MART, "genre_uuid_bridge")
    return written


def genre_pairs_export(spark: SparkSession, root: str) -> DataFrame:
    """(genre, tconst) pairs to a table and, from that written table, to a time-named folder."""
    folder = new_run_folder(spark, export_path(spark, "genre_pairs"))
    write_table(genre_pairs(MovieSources(spark, root).title), MART, "genre_pairs")
    written = read_written(spark, MART, "genre_pairs")
    write_json_lines(written, folder)
    return written


def sample_consistent_principals(spark: SparkSession, root: str, k: int = 500) -> DataFrame:
    """A development sample that keeps its references: k people, up to k of their credits.

    The people sample is written before the credits are chosen, so the credits
    are drawn against exactly the people that were kept.
    """
    m = MovieSources(spark, root)
    write_table(person_names(m.raw("name_basics")).limit(k), MART, "names_sample")
    people = read_written(spark, MART, "names_sample")
    credits = keep_referenced(m.principals, "nconst", people, "nconst").limit(k)
    write_table(credits, MART, "principals_sample")
    return read_written(spark, MART, "principals_sample")

"""Analytical reports over the movie mart.

The seven published reports are SQL over mart tables, kept as templates whose
placeholders are either catalog tables (for the persistent views) or DataFrames
(for the jobs that read raw sources).  Joins on title text fan out, so the
title side is first collapsed to one row per text carrying sums and counts; the
means are then sums over counts, never means of means.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martkit.config import checkpoint_root
from martkit.functions import MISSING
from martkit.operators.joins import keep_referenced, sized_broadcast
from martkit.plans.movie_exports import actor_names, actress_names, film_dates, genre_bridge, genre_dimension, genre_pairs
from martkit.plans.movie_mart import MART, MovieSources, staging_buckets
from martkit.sources.catalog import (
    WRITE_PARALLELISM,
    count_rows,
    create_view,
    read_written,
    write_bucketed,
    write_tables,
)

REPORTS = "reports"

# --- published reports (Spark SQL templates) -----------------------------------------------

RATING_BY_TYPE = """
SELECT titleType, avg(averageRating) AS averageRating
FROM {title}
WHERE startYear > 1990
GROUP BY titleType
"""

RATING_BY_REGION = r"""
SELECT a.region, avg(t.averageRating) AS averageRating
FROM {akas} a JOIN {title} t ON a.titleId = t.tconst
WHERE a.region IS NOT NULL AND a.region <> '\\N'
GROUP BY a.region
"""

RATING_OVER_TIME = """
SELECT f.Numerical_Date, f.Release_Date, t.averageRating, t.numVotes
FROM {films} f JOIN {title} t ON f.Title = t.primaryTitle
WHERE f.Numerical_Date IS NOT NULL AND t.averageRating IS NOT NULL
"""

RATING_BY_ACTRESS = """
WITH per_text AS (
  SELECT primaryTitle, avg(averageRating) AS averageRating, sum(numVotes) AS numVotes
  FROM {title}
  GROUP BY primaryTitle)
SELECT a.firstName, a.lastName, p.primaryTitle, p.averageRating, p.numVotes
FROM {actresses} a JOIN per_text p ON a.Debut_aslead_role = p.primaryTitle
WHERE p.averageRating IS NOT NULL
ORDER BY p.averageRating DESC, a.firstName, a.lastName, p.primaryTitle
"""

RATING_BY_DIRECTOR = """
WITH per_text AS (
  SELECT primaryTitle, sum(averageRating) AS rating_sum, count(averageRating) AS rated,
         count(*) AS titles
  FROM {title}
  GROUP BY primaryTitle)
SELECT f.Director, try_divide(sum(p.rating_sum), sum(p.rated)) AS averageRating,
       sum(p.titles) AS numMovies
FROM {films} f JOIN per_text p ON f.Title = p.primaryTitle
GROUP BY f.Director
HAVING sum(p.titles) >= 5
ORDER BY averageRating DESC NULLS LAST, f.Director
LIMIT 10
"""

RATING_BY_MONTH = """
WITH per_text AS (
  SELECT primaryTitle, sum(averageRating) AS rating_sum, count(averageRating) AS rated,
         sum(numVotes) AS vote_sum
  FROM {title}
  GROUP BY primaryTitle)
SELECT f.Release_Month, try_divide(sum(p.rating_sum), sum(p.rated)) AS averageRating,
       sum(p.vote_sum) AS numVotes
FROM {films} f JOIN per_text p ON f.Title = p.primaryTitle
WHERE f.Release_Month IS NOT NULL
GROUP BY f.Release_Month
ORDER BY f.Release_Month
"""

RATING_BY_GENRE = """
SELECT g.genre, avg(t.averageRating) AS averageRating, sum(t.numVotes) AS numVotes
FROM {bridge} b
  JOIN {title} t ON b.tconst = t.tconst
  JOIN {genre} g ON g.genre_id = b.genre_id
GROUP BY g.genre
ORDER BY averageRating DESC NULLS LAST, g.genre
"""

#: View name -> (template, placeholder -> mart table).
PUBLISHED = {
    "rating_by_type": (RATING_BY_TYPE, {"title": "title"}),
    "rating_by_region": (RATING_BY_REGION, {"akas": "title_akas", "title": "title"}),
    "rating_over_time": (RATING_OVER_TIME, {"films": "films", "title": "title"}),
    "rating_by_actress": (RATING_BY_ACTRESS, {"actresses": "actresses", "title": "title"}),
    "rating_by_director": (RATING_BY_DIRECTOR, {"films": "films", "title": "title"}),
    "rating_by_month": (RATING_BY_MONTH, {"films": "films", "title": "title"}),
    "rating_by_genre": (RATING_BY_GENRE, {"genre": "genre", "bridge": "genre_bridge", "title": "title"}),
}


def run_report(spark: SparkSession, name: str, **frames: DataFrame) -> DataFrame:
    """Evaluate a published report's template over the given DataFrames."""
    template, _ = PUBLISHED[name]
    return spark.sql(template, **frames)


def view_sql(name: str, namespace: str = MART) -> str:
    template, tables = PUBLISHED[name]
    return template.format(**{k: f"`{namespace}`.`{v}`" for k, v in tables.items()})


def rating_by_type(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, "rating_by_type", title=MovieSources(spark, root).title)


def rating_by_region(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    return run_report(spark, "rating_by_region", akas=m.raw("title_akas"), title=m.title)


def rating_over_time(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    return run_report(spark, "rating_over_time", films=film_dates(m.films), title=m.title)


def rating_by_actress(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    actresses = actress_names(m.raw("bollywood_actress"), m.raw("bollywood_films"))
    return run_report(spark, "rating_by_actress", actresses=actresses, title=m.title)


def rating_by_director(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    return run_report(spark, "rating_by_director", films=film_dates(m.films), title=m.title)


def rating_by_month(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    return run_report(spark, "rating_by_month", films=film_dates(m.films), title=m.title)


def genre_ratings(title: DataFrame) -> DataFrame:
    """Mean rating and total votes per genre token, in one pass over the titles.

    This is the published genre report without its two joins, which are
    identities here: the genre key is the SHA-1 of the token, so the dimension
    maps a bridge row back to its own token, and the bridge is exploded from the
    title rows themselves (tconst is unique), so joining it back to the title
    re-attaches that title's own rating.  What remains is an explode and a
    partial aggregation, with one shuffle of at most one row per genre and
    partition after the title merge.
    """
    tokens = title.select(F.explode(F.split("genres", ",", -1)).alias("genre"), "averageRating", "numVotes")
    agg = tokens.groupBy("genre").agg(F.avg("averageRating").alias("averageRating"),
                                      F.sum("numVotes").alias("numVotes"))
    return agg.orderBy(F.desc_nulls_last("averageRating"), "genre")


def rating_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: mean rating and total votes per genre (the genre dimension/bridge report)."""
    return genre_ratings(MovieSources(spark, root).title)


VIEW_COUNT_SCHEMA = StructType([StructField("view_name", StringType()), StructField("row_count", LongType())])


def publish_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Write the mart tables the reports read, then create or replace the seven views.

    The title, its aliases and the genre bridge are bucketed by title id, so
    the views' joins on the title read co-located buckets instead of shuffling
    on every query.  Views resolve their tables by name at query time, so
    rewriting a mart table is reflected without publishing again.
    """
    m = MovieSources(spark, root)
    buckets = staging_buckets(spark)
    write_bucketed(m.title, MART, "title", ["tconst"], buckets)
    title = read_written(spark, MART, "title")
    akas = keep_referenced(m.raw("title_akas"), "titleId", title, "tconst")
    with ThreadPoolExecutor(max_workers=WRITE_PARALLELISM) as pool:
        jobs = [
            pool.submit(write_bucketed, akas, MART, "title_akas", ["titleId"], buckets),
            pool.submit(write_bucketed, genre_bridge(title), MART, "genre_bridge", ["tconst"], buckets),
            pool.submit(write_tables, {
                "films": film_dates(m.films),
                "actresses": actress_names(m.raw("bollywood_actress"), m.raw("bollywood_films")),
                "genre": genre_dimension(title),
            }, MART),
        ]
        for job in jobs:
            job.result()
    for view in PUBLISHED:
        create_view(spark, REPORTS, view, view_sql(view))
    counts = count_rows({view: spark.table(f"`{REPORTS}`.`{view}`") for view in PUBLISHED})
    return spark.createDataFrame([(view, counts[view]) for view in PUBLISHED], VIEW_COUNT_SCHEMA)


# --- other reports -------------------------------------------------------------------------


def _alias_votes(akas: DataFrame, ratings: DataFrame) -> DataFrame:
    joined = akas.join(ratings, akas["titleId"] == ratings["tconst"])
    return joined.groupBy("region").agg(
        F.avg("averageRating").alias("Average_Rating"), F.sum("numVotes").alias("Total_Votes"))


def top_regions_by_votes(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    agg = _alias_votes(m.raw("title_akas"), m.raw("title_ratings"))
    return agg.orderBy(F.desc("Total_Votes"), "region").limit(10)


def top_regions_by_rating(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    agg = _alias_votes(m.raw("title_akas"), m.raw("title_ratings")).where(F.col("Total_Votes") > 1000)
    return agg.orderBy(F.desc("Average_Rating"), "region").limit(10)


def director_first_year(spark: SparkSession, root: str) -> DataFrame:
    films = MovieSources(spark, root).raw("bollywood_films")
    agg = films.groupBy("Director").agg(F.min("Year").alias("First_Year"))
    return agg.where(F.col("First_Year") > 1930).orderBy(F.asc_nulls_first("Director")).limit(10)


def height_histogram(spark: SparkSession, root: str) -> DataFrame:
    actors = MovieSources(spark, root).raw("bollywood_actors")
    agg = actors.groupBy("Height_in_cm_").agg(F.count("Height_in_cm_").alias("count"))
    return agg.where(F.col("count") >= 10).orderBy(F.desc("Height_in_cm_")).limit(10)


def debut_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Joined-row count per actress name without materialising the join.

    Film rows are counted per title first; each actress row then adds its
    debut title's count, which equals the number of joined rows.
    """
    m = MovieSources(spark, root)
    per_title = m.raw("bollywood_films").groupBy("Title").agg(F.count(F.lit(1)).alias("film_rows"))
    actress = m.raw("bollywood_actress")
    joined = actress.join(per_title, actress["Debut_aslead_role"] == per_title["Title"])
    agg = joined.groupBy("Name").agg(F.sum("film_rows").alias("count"))
    return agg.orderBy(F.desc("count"), "Name").limit(10)


def prolific_directors(spark: SparkSession, root: str) -> DataFrame:
    films = MovieSources(spark, root).raw("bollywood_films")
    kept = films.where(F.col("Director").isNotNull() & (F.col("Director") != "Unknown"))
    agg = kept.groupBy("Director").agg(F.count("Title").alias("count"))
    return agg.orderBy(F.desc("count"), "Director").limit(10)


def longest_series(spark: SparkSession, root: str) -> DataFrame:
    """Episodes per series over the pruned episode table.

    Episodes are counted per parent before the parent check, so the hot series
    never meets a join: the parent filter then runs on one row per series.
    """
    m = MovieSources(spark, root)
    title_keys = m.title.select("tconst")
    episodes = keep_referenced(m.raw("title_episode"), "tconst", title_keys, "tconst")
    per_parent = episodes.groupBy("parentTconst").agg(F.count("tconst").alias("num_episodes"))
    per_parent = keep_referenced(per_parent, "parentTconst", title_keys, "tconst")
    return (per_parent.where(F.col("num_episodes") > 10)
            .orderBy(F.desc("num_episodes"), "parentTconst").limit(10))


def rating_by_adult_flag(spark: SparkSession, root: str) -> DataFrame:
    title = MovieSources(spark, root).title
    return (title.where(F.col("startYear") > 2000).groupBy("isAdult")
            .agg(F.avg("averageRating").alias("averageRating"),
                 F.sum("numVotes").alias("totalAttention")))


def top_rated_shorts(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    shorts = m.raw("title_basics").where(F.col("titleType") == "short")
    joined = shorts.join(m.raw("title_ratings"), "tconst")
    return (joined.select("tconst", "titleType", "primaryTitle", "averageRating", "numVotes")
            .orderBy(F.desc("averageRating"), "tconst").limit(10))


def actor_episode_credits(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    p = m.raw("title_principals").where(F.col("category") == "actor").alias("p")
    e = m.raw("title_episode").alias("e")
    joined = p.join(e, F.col("p.tconst") == F.col("e.tconst"))
    out = joined.select("p.tconst", "p.ordering", "p.nconst", "p.category", "p.job",
                        F.col("e.tconst").alias("episode_tconst"), "e.parentTconst",
                        "e.seasonNumber", "e.episodeNumber")
    return out.orderBy("ordering", "tconst", "nconst", "job").limit(10)


def french_alias_credits(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    a = m.raw("title_akas").where(F.col("region") == "FR").alias("a")
    p = m.raw("title_principals").alias("p")
    joined = a.join(p, F.col("a.titleId") == F.col("p.tconst"))
    out = joined.select("a.titleId", "a.ordering", "a.title", "a.region", "a.language", "a.types",
                        "a.attributes", "a.isOriginalTitle", "p.tconst",
                        F.col("p.ordering").alias("principal_ordering"), "p.nconst", "p.category", "p.job")
    return out.orderBy("principal_ordering", "titleId", "ordering", "nconst").limit(10)


def above_type_average(spark: SparkSession, root: str) -> DataFrame:
    """Titles rated above their type's mean.

    The per-type means are one row per type: they are computed once, checkpointed,
    and broadcast after a size check, instead of shuffling every title by its
    few, heavily shared types.
    """
    checkpoint_root(spark)
    title = MovieSources(spark, root).title
    rated = title.where(F.col("averageRating").isNotNull() & F.col("titleType").isNotNull())
    means = rated.groupBy("titleType").agg(F.avg("averageRating").alias("_type_mean")).checkpoint()
    joined = rated.join(sized_broadcast(means), "titleType")
    return (joined.where(F.col("averageRating") > F.col("_type_mean"))
            .select("tconst", "originalTitle", "titleType", "averageRating")
            .orderBy("titleType", "tconst"))


def social_debut_films(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    films = m.raw("bollywood_films").where(F.col("Genre") == "social")
    actress = m.raw("bollywood_actress")
    joined = films.join(actress, films["Title"] == actress["Debut_aslead_role"])
    out = joined.select("Title", "Director", "Year", "Genre", "Release_Month", "Release_Date", "Cast",
                        "Name", "Height_in_cm_", "Debut_aslead_role")
    return out.orderBy(F.asc_nulls_first("Year"), "Title", "Director", "Name").limit(10)


def _trim_spaces(c):
    return F.trim(c, F.lit(" "))


def cast_links(films: DataFrame, actors: DataFrame, actresses: DataFrame) -> DataFrame:
    """(Name, role, Title, Director) for every catalogue film whose cast names the person.

    Cast lists are exploded and joined on the trimmed name; both sides are
    reduced to distinct rows first, which makes the join output distinct.
    """
    tokens = (films.select(F.explode(F.split("Cast", ",", -1)).alias("token"), "Title", "Director")
              .select(_trim_spaces(F.col("token")).alias("Name"), "Title", "Director")
              .where(F.col("Name") != "")
              .distinct())
    people = (actors.select(_trim_spaces(F.col("Name")).alias("Name"), F.lit("actor").alias("role"))
              .unionByName(actresses.select(_trim_spaces(F.col("Name")).alias("Name"),
                                            F.lit("actress").alias("role")))
              .where(F.col("Name").isNotNull())
              .distinct())
    return people.join(tokens, "Name").select("Name", "role", "Title", "Director")


def cast_membership(spark: SparkSession, root: str) -> DataFrame:
    m = MovieSources(spark, root)
    return cast_links(m.raw("bollywood_films"), m.raw("bollywood_actors"), m.raw("bollywood_actress"))


#: Typical day ordinal (year 2000); subtracting it keeps the correlation sums small.
ORDINAL_SHIFT = 2000 * 365


def rating_date_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of release ordinal with rating and with votes.

    Over the matched (film, title) pairs of the rating-over-time report, but
    without building them: titles are reduced to sums per title text, films
    carry their shifted ordinal, and the six sufficient sums are added up.
    """
    m = MovieSources(spark, root)
    films = film_dates(m.films).where(F.col("Numerical_Date").isNotNull())
    rated = m.title.where(F.col("averageRating").isNotNull())
    votes = F.col("numVotes").cast("double")
    per_text = rated.groupBy("primaryTitle").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("averageRating").alias("sy"),
        F.sum(F.col("averageRating") * F.col("averageRating")).alias("syy"),
        F.count("numVotes").alias("nv"),
        F.sum(votes).alias("sv"),
        F.sum(votes * votes).alias("svv"),
        F.min("averageRating").alias("ly"), F.max("averageRating").alias("hy"),
        F.min(votes).alias("lv"), F.max(votes).alias("hv"),
    )
    x = (F.col("Numerical_Date") - F.lit(ORDINAL_SHIFT)).cast("double")
    joined = films.join(per_text, films["Title"] == per_text["primaryTitle"])
    sums = joined.agg(
        F.sum("n").alias("n"),
        F.sum(x * F.col("n")).alias("sx"),
        F.sum(x * x * F.col("n")).alias("sxx"),
        F.sum("sy").alias("sy"),
        F.sum("syy").alias("syy"),
        F.sum(x * F.col("sy")).alias("sxy"),
        F.sum("nv").alias("nv"),
        F.sum(x * F.col("nv")).alias("vx"),
        F.sum(x * x * F.col("nv")).alias("vxx"),
        F.sum("sv").alias("sv"),
        F.sum("svv").alias("svv"),
        F.sum(x * F.col("sv")).alias("sxv"),
        F.min(x).alias("lx"), F.max(x).alias("hx"),
        F.min(F.when(F.col("nv") > 0, x)).alias("lxv"), F.max(F.when(F.col("nv") > 0, x)).alias("hxv"),
        *(f(name).alias(name) for f, names in ((F.min, ("ly", "lv")), (F.max, ("hy", "hv"))) for name in names),
    )

    def pearson(n, sx, sy, sxx, syy, sxy, varies):
        # sums of one repeated value can leave a rounding remainder as variance; the extremes tell
        n = F.col(n).cast("double")
        cov = n * F.col(sxy) - F.col(sx) * F.col(sy)
        vx = n * F.col(sxx) - F.col(sx) * F.col(sx)
        vy = n * F.col(syy) - F.col(sy) * F.col(sy)
        return F.when((n >= 2) & varies & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))

    return sums.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pairs"),
        pearson("n", "sx", "sy", "sxx", "syy", "sxy", F.expr("lx < hx and ly < hy")).alias("corr_rating"),
        pearson("nv", "vx", "sv", "vxx", "svv", "sxv", F.expr("lxv < hxv and lv < hv")).alias("corr_votes"),
    )


def count_distinct_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct (first, last) tuples of split actor names, NULL-holding tuples counted."""
    names = actor_names(MovieSources(spark, root).raw("bollywood_actors"))
    return names.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct(F.struct("firstName", "lastName")).alias("distinct_pairs"))



def rating_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Titles, rated titles, mean rating and total votes per start decade.

    Titles whose start year is unknown (stored as 0) form one row with a NULL decade.
    """
    title = MovieSources(spark, root).title
    decade = F.when(F.col("startYear") > 0, (F.floor(F.col("startYear") / 10) * 10).cast("bigint"))
    return (title.groupBy(decade.alias("decade"))
            .agg(F.count(F.lit(1)).alias("titles"), F.count("averageRating").alias("rated"),
                 F.avg("averageRating").alias("averageRating"), F.sum("numVotes").alias("numVotes"))
            .orderBy(F.asc_nulls_first("decade")))


def director_credits(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Directors with the most directed titles, from the packed crew lists.

    Each title's director list is exploded (distinct ids per title) and counted
    per person with a partial aggregation, so a person on a large share of all
    titles ships one row per partition.  Names are attached after aggregating,
    to one row per director.
    """
    m = MovieSources(spark, root)
    title = m.title.where(F.col("directors") != F.lit(MISSING))
    links = title.select(F.explode(F.array_distinct(F.split("directors", ",", -1))).alias("nconst"),
                         "averageRating", "numVotes").where(F.col("nconst") != "")
    per = links.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles"), F.count("averageRating").alias("rated"),
                                      F.avg("averageRating").alias("averageRating"))
    top = per.orderBy(F.desc("titles"), "nconst").limit(k)
    names = m.raw("name_basics").select("nconst", "primaryName")
    return (top.join(names, "nconst", "left")
            .select("nconst", "primaryName", "titles", "rated", "averageRating")
            .orderBy(F.desc("titles"), "nconst"))


def alias_language_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Alias rows and distinct titles per (region, language), missing markers kept as their own values.

    Exact distinct titles come from a two-level aggregation (distinct (region,
    language, title) first, then a count), both partial, so the dominant region
    never gathers in one task.
    """
    akas = MovieSources(spark, root).raw("title_akas")
    rows = akas.groupBy("region", "language").agg(F.count(F.lit(1)).alias("aliases"))
    titles = (akas.select("region", "language", "titleId").distinct()
              .groupBy("region", "language").agg(F.count(F.lit(1)).alias("titles")))
    joined = rows.join(titles, [rows["region"].eqNullSafe(titles["region"]),
                                rows["language"].eqNullSafe(titles["language"])])
    return (joined.select(rows["region"], rows["language"], "aliases", "titles")
            .orderBy(F.desc("aliases"), "region", "language"))


def credit_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per credit category: credits, distinct people, and the share of the most-credited person.

    Counts per (category, person) come first; the per-category totals and maximum
    are a second aggregation over those counts, so a person holding a tenth of
    all credits is one row after the first step.
    """
    principals = MovieSources(spark, root).raw("title_principals")
    per_person = principals.groupBy("category", "nconst").agg(F.count(F.lit(1)).alias("n"))
    agg = per_person.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("credits"),
        F.count("nconst").alias("people"),
        F.max("n").alias("top_credits"))
    return (agg.select("category", "credits", "people", "top_credits",
                       (F.col("top_credits") / F.col("credits")).alias("top_share"))
            .orderBy(F.desc("credits"), "category"))


def episodes_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Episodes per (series, season) over the pruned episode table; an unknown season is NULL.

    Episodes are counted per (series, season) before the series check, as in
    ``longest_series``, so the biggest series never meets a join.
    """
    m = MovieSources(spark, root)
    title_keys = m.title.select("tconst")
    episodes = keep_referenced(m.raw("title_episode"), "tconst", title_keys, "tconst")
    season = F.when(F.col("seasonNumber") == F.lit(MISSING), F.lit(None).cast("bigint")) \
        .otherwise(F.col("seasonNumber").cast("bigint"))
    per_season = episodes.groupBy("parentTconst", season.alias("season")).agg(F.count(F.lit(1)).alias("episodes"))
    per_season = keep_referenced(per_season, "parentTconst", title_keys, "tconst")
    return per_season.orderBy("parentTconst", F.asc_nulls_first("season"))


def writer_director_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per title type: titles, and titles whose packed writer and director lists share a person.

    The two lists of one row are intersected in place (no explode, no join);
    the missing marker and empty tokens name nobody.
    """
    title = MovieSources(spark, root).title

    def people(c: str):
        tokens = F.split(F.col(c), ",", -1)
        return F.filter(tokens, lambda t: (t != F.lit(MISSING)) & (t != F.lit("")))

    shared = F.size(F.array_intersect(people("writers"), people("directors"))) > 0
    return (title.groupBy("titleType")
            .agg(F.count(F.lit(1)).alias("titles"), F.count_if(shared).alias("overlapping"))
            .orderBy(F.asc_nulls_first("titleType")))


def credit_category_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Distinct credits of known people on known titles, per category and start decade.

    Titles without a known start year form rows with a NULL decade.
    """
    m = MovieSources(spark, root)
    credits = m.raw("title_principals").select("nconst", "tconst", "category").distinct()
    credits = credits.join(m.raw("name_basics").select("nconst"), "nconst", "left_semi")
    years = m.title.groupBy("tconst").agg(F.max("startYear").alias("startYear"))
    decade = F.when(F.col("startYear") > 0, (F.floor(F.col("startYear") / 10) * 10).cast("bigint"))
    return credits.join(years, "tconst").groupBy("category", decade.alias("decade")).agg(F.count(F.lit(1)).alias("credits"))


def genre_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many titles list each two genres together.

    Pairs are made within one title's short list, never between titles.
    """
    pairs = genre_pairs(MovieSources(spark, root).title)
    lists = pairs.groupBy("tconst").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    first = lists.select("genres", F.posexplode("genres").alias("place", "genre_a"))
    later = F.slice("genres", F.col("place") + 2, F.size("genres"))
    return (first.select("genre_a", F.explode(later).alias("genre_b"))
            .groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("titles")))

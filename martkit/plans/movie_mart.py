"""Staging-to-mart jobs for the movie warehouse.

Staging copies the ten raw sources unchanged.  The mart types the year and
runtime columns, merges basics, crew and ratings into one title entity, keeps
one credit per (person, title) and one catalogue film per (title, director),
and removes rows whose references have no parent.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martkit.config import checkpoint_root
from martkit.functions import sentinel_to_long
from martkit.operators.dedupe import keep_one_per_key
from martkit.operators.joins import drop_referenced, flag_listed
from martkit.sources.catalog import (
    WRITE_PARALLELISM,
    ensure_namespace,
    read_written,
    write_bucketed,
    write_table,
    write_tables,
)
from martkit.sources.tables import MOVIE_SOURCES, Sources

STAGING = "staging"
MART = "mart"

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


class MovieSources:
    """Raw movie tables of one source folder, read under their declared schemas, and
    the mart entities derived from them (all lazy).

    ``MovieSources.staged(spark)`` reads the same tables from the bucketed
    staging namespace instead, where the title merge needs no shuffle.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root
        self._src = Sources(spark, root) if root is not None else None

    @classmethod
    def staged(cls, spark: SparkSession) -> "MovieSources":
        return cls(spark, None)

    def raw(self, name: str) -> DataFrame:
        if self._src is None:
            return read_written(self.spark, STAGING, name)
        return self._src[name]

    @cached_property
    def title(self) -> DataFrame:
        return build_title(self.raw("title_basics"), self.raw("title_crew"), self.raw("title_ratings"))

    @cached_property
    def names(self) -> DataFrame:
        return conform_name_basics(self.raw("name_basics"))

    @cached_property
    def principals(self) -> DataFrame:
        return dedupe_principals(self.raw("title_principals"))

    @cached_property
    def films(self) -> DataFrame:
        return dedupe_films(self.raw("bollywood_films"))


# --- mart entities -------------------------------------------------------------------------

TITLE_COLUMNS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
    "runtimeMinutes", "genres", "directors", "writers", "averageRating", "numVotes",
]


def build_title(basics: DataFrame, crew: DataFrame, ratings: DataFrame) -> DataFrame:
    """Basics inner-join crew, left-join ratings, years and runtime typed (marker -> 0).

    All three sides are keyed by tconst, so one hash partitioning on tconst serves
    both joins and later joins or explodes on the title.
    """
    b = basics.alias("b")
    c = crew.select("tconst", "directors", "writers").alias("c")
    r = ratings.select("tconst", "averageRating", "numVotes").alias("r")
    merged = b.join(c, "tconst", "inner").join(r, "tconst", "left")
    return merged.select(
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        sentinel_to_long("startYear").alias("startYear"),
        sentinel_to_long("endYear").alias("endYear"),
        sentinel_to_long("runtimeMinutes").alias("runtimeMinutes"),
        "genres", "directors", "writers", "averageRating", "numVotes",
    )


def conform_name_basics(names: DataFrame) -> DataFrame:
    """People with birth and death years as BIGINT (marker -> 0, NULL stays NULL)."""
    return names.select(
        "nconst", "primaryName",
        sentinel_to_long("birthYear").alias("birthYear"),
        sentinel_to_long("deathYear").alias("deathYear"),
        "primaryProfession", "knownForTitles",
    )


def dedupe_principals(principals: DataFrame) -> DataFrame:
    """One whole credit row per (nconst, tconst)."""
    return keep_one_per_key(principals.select("tconst", "ordering", "nconst", "category", "job"),
                            ["nconst", "tconst"])


def dedupe_films(films: DataFrame) -> DataFrame:
    """One whole catalogue row per (Title, Director); a NULL director is one group."""
    return keep_one_per_key(
        films.select("Title", "Director", "Year", "Genre", "Release_Month", "Release_Date", "Cast"),
        ["Title", "Director"],
    )


# --- staging -----------------------------------------------------------------------------

#: Bucketing of the staging copy: tables joined on a key share its bucketing, so the title
#: merge and joins to the title read co-located buckets instead of shuffling.  Credits are
#: bucketed by title, not person, so the hot archive credit spreads over all buckets.
STAGING_BUCKET_KEYS = {
    "title_basics": ["tconst"],
    "title_crew": ["tconst"],
    "title_ratings": ["tconst"],
    "title_akas": ["titleId"],
    "title_episode": ["tconst"],
    "title_principals": ["tconst"],
    "name_basics": ["nconst"],
}

#: Session setting for the staging bucket count; size it so a bucket fits one task.  When
#: unset, the shuffle partition count is used, so bucketed joins line up with shuffled ones.
BUCKETS_CONF = "spark.martkit.staging.buckets"


def staging_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def stage_movie_sources(spark: SparkSession, root: str) -> DataFrame:
    """Copy the ten raw sources unchanged into ``staging``; report rows per table.

    Every source is checked against its declared schema before anything is
    written, so a drifted source fails the job without a partial load.  Large
    tables are written bucketed by their join key (see ``STAGING_BUCKET_KEYS``);
    rows and values are unchanged.
    """
    src = Sources(spark, root)
    frames = {name: src[name] for name in MOVIE_SOURCES}
    buckets = staging_buckets(spark)

    def stage(name: str) -> int:
        if name in STAGING_BUCKET_KEYS:
            return write_bucketed(frames[name], STAGING, name, STAGING_BUCKET_KEYS[name], buckets, count=True)
        return write_table(frames[name], STAGING, name, count=True)

    ensure_namespace(spark, STAGING)
    with ThreadPoolExecutor(max_workers=WRITE_PARALLELISM) as pool:
        counts = dict(zip(frames, pool.map(stage, frames)))
    return spark.createDataFrame([(name, counts[name]) for name in frames], COUNT_SCHEMA)


# --- orphan pruning ------------------------------------------------------------------------

#: The six mart references, in pruning order: (step, child, child column, parent).
PRUNE_STEPS = [
    ("principals_nconst", "principals", "nconst", "names"),
    ("principals_tconst", "principals", "tconst", "title"),
    ("episode_tconst", "episode", "tconst", "title"),
    ("episode_parent", "episode", "parentTconst", "title"),
    ("akas_titleid", "title_akas", "titleId", "title"),
    ("actress_debut", "bollywood_actress", "Debut_aslead_role", "films"),
]

_PARENT_KEY = {"names": "nconst", "title": "tconst", "films": "Title"}

PRUNE_SCHEMA = StructType([
    StructField("relationship", StringType()),
    StructField("removed", LongType()),
    StructField("remaining", LongType()),
])


@dataclass
class PruneResult:
    tables: dict[str, DataFrame]
    report: list[tuple[str, int, int]]


def parent_keys(parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The distinct non-NULL keys of each parent, checkpointed: several steps read them."""
    def keys(name: str) -> DataFrame:
        key = _PARENT_KEY[name]
        checkpoint_root(parents[name].sparkSession)
        return parents[name].select(key).where(F.col(key).isNotNull()).distinct().checkpoint()

    with ThreadPoolExecutor(max_workers=len(parents)) as pool:
        return dict(zip(parents, pool.map(keys, parents)))


def prune_orphans(children: dict[str, DataFrame], parents: dict[str, DataFrame]) -> PruneResult:
    """Write each child pruned over its references in order, counting as it writes.

    ``parents`` come from :func:`parent_keys`.  A child's references become boolean
    flags from left joins against them; the rows removed by each step are counted by an observation on
    the write, so the report costs no extra pass.  NULL references are removed.
    Children are independent, so their jobs run concurrently.
    """

    def prune(child_name: str) -> tuple[list[tuple[str, int, int]], DataFrame]:
        child = children[child_name]
        steps = [s for s in PRUNE_STEPS if s[1] == child_name]
        flagged = child
        flags = []
        for i, (_, _, column, parent) in enumerate(steps):
            flag = f"_ok{i}"
            flagged = flag_listed(flagged, column, parents[parent], flag)
            flags.append(F.col(flag))
        metrics = []
        for i in range(len(flags)):
            before = F.lit(True)
            for f in flags[:i]:
                before = before & f
            metrics.append(F.count_if(before & ~flags[i]).alias(f"removed{i}"))
            metrics.append(F.count_if(before & flags[i]).alias(f"remaining{i}"))
        obs = Observation(f"prune_{child_name}_{uuid.uuid4().hex[:8]}")
        keep = flags[0]
        for f in flags[1:]:
            keep = keep & f
        pruned = flagged.observe(obs, *metrics).where(keep).select(*child.columns)
        write_table(pruned, MART, child_name)
        got = obs.get
        rows = [(step, int(got[f"removed{i}"]), int(got[f"remaining{i}"])) for i, (step, *_r) in enumerate(steps)]
        return rows, read_written(child.sparkSession, MART, child_name)

    with ThreadPoolExecutor(max_workers=len(children) or 1) as pool:
        results = dict(zip(children, pool.map(prune, children)))
    order = [s[0] for s in PRUNE_STEPS]
    report = sorted((row for rows, _ in results.values() for row in rows), key=lambda r: order.index(r[0]))
    return PruneResult({name: df for name, (_, df) in results.items()}, report)


def assert_no_orphans(tables: dict[str, DataFrame], parents: dict[str, DataFrame]) -> None:
    """Recheck the distinct values of every pruned reference in one job; raise if any orphan remains."""
    checks = [
        drop_referenced(tables[child].select(column).distinct(), column, parents[parent], _PARENT_KEY[parent])
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit(step).alias("step"), "n")
        for step, child, column, parent in PRUNE_STEPS if child in tables
    ]
    left = [r["step"] for r in reduce(DataFrame.unionByName, checks).where("n > 0").collect()]
    if left:
        raise AssertionError(f"orphans remain after pruning: {left}")


def prune_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    """Prune principals, episode, akas and actresses; write them; report per step."""
    m = MovieSources(spark, root)
    parents = parent_keys({"title": m.title, "names": m.raw("name_basics"), "films": m.raw("bollywood_films")})
    children = {
        "principals": m.principals,
        "episode": m.raw("title_episode"),
        "title_akas": m.raw("title_akas"),
        "bollywood_actress": m.raw("bollywood_actress"),
    }
    result = prune_orphans(children, parents)
    assert_no_orphans(result.tables, parents)
    return spark.createDataFrame(result.report, PRUNE_SCHEMA)


# --- whole mart ----------------------------------------------------------------------------

MART_TABLES = ["title", "name_basics", "principals", "episode", "title_akas", "bollywood",
               "bollywood_actors", "bollywood_actress"]


def build_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the eight mart tables in one run and report each table's rows.

    The sources are first copied to the bucketed staging layer and the mart is
    built from there, so the title merge reads co-located buckets.  Parents are
    written first and read back, so every child prunes against the written table
    instead of recomputing the title merge.  The run ends with the duplicate-key
    and orphan rechecks; any finding fails the job.
    """
    stage_movie_sources(spark, root)
    m = MovieSources.staged(spark)
    with ThreadPoolExecutor(max_workers=2) as pool:
        title_rows = pool.submit(write_bucketed, m.title, MART, "title", ["tconst"], staging_buckets(spark), count=True)
        counts: dict[str, int] = write_tables({
            "name_basics": m.names, "bollywood": m.films, "bollywood_actors": m.raw("bollywood_actors"),
        }, MART, count=True)
        counts["title"] = title_rows.result()
    parents = parent_keys({"title": read_written(spark, MART, "title"), "names": read_written(spark, MART, "name_basics"),
                           "films": read_written(spark, MART, "bollywood")})
    children = {
        "principals": m.principals,
        "episode": m.raw("title_episode"),
        "title_akas": m.raw("title_akas"),
        "bollywood_actress": m.raw("bollywood_actress"),
    }
    result = prune_orphans(children, parents)
    last_step = {child: step for step, child, _, _ in PRUNE_STEPS}
    remaining = {step: kept for step, _, kept in result.report}
    for name in children:
        counts[name] = remaining[last_step[name]]
    assert_no_orphans(result.tables, parents)
    _assert_unique(spark, {"title": ["tconst"], "principals": ["nconst", "tconst"], "bollywood": ["Title", "Director"]})
    return spark.createDataFrame([(t, counts[t]) for t in MART_TABLES], COUNT_SCHEMA)


def _assert_unique(spark: SparkSession, keys: dict[str, list[str]]) -> None:
    """Duplicate-key check of several written mart tables in one job."""
    checks = [read_written(spark, MART, t).groupBy(*k).count().where("count > 1")
              .agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table"), "n") for t, k in keys.items()]
    repeated = [r["table"] for r in reduce(DataFrame.unionByName, checks).where("n > 0").collect()]
    if repeated:
        raise AssertionError(f"repeated keys after deduplication in {repeated}")


# --- single-table jobs ---------------------------------------------------------------------

def build_title_job(spark: SparkSession, root: str) -> DataFrame:
    """Write ``mart.title`` and return it."""
    write_table(MovieSources(spark, root).title, MART, "title")
    return read_written(spark, MART, "title")


def conform_name_basics_job(spark: SparkSession, root: str) -> DataFrame:
    write_table(MovieSources(spark, root).names, MART, "name_basics")
    return read_written(spark, MART, "name_basics")


def dedupe_principals_job(spark: SparkSession, root: str) -> DataFrame:
    write_table(MovieSources(spark, root).principals, MART, "principals_dedup")
    return read_written(spark, MART, "principals_dedup")


def dedupe_films_job(spark: SparkSession, root: str) -> DataFrame:
    write_table(MovieSources(spark, root).films, MART, "bollywood")
    return read_written(spark, MART, "bollywood")

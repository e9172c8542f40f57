"""Source tables as they arrive, with their declared schemas.

Each source is one Parquet file ``<root>/<name>.parquet``.  Reading with a
declared schema checks the file's own schema first and fails on any difference,
so a drifted source stops the job instead of loading partly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Declared schemas of the raw movie-warehouse sources (Spark DDL).
MOVIE_SOURCES: dict[str, str] = {
    "title_basics": (
        "tconst STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, "
        "isAdult BIGINT, startYear STRING, endYear STRING, runtimeMinutes STRING, genres STRING"
    ),
    "title_crew": "tconst STRING, directors STRING, writers STRING",
    "title_ratings": "tconst STRING, averageRating DOUBLE, numVotes BIGINT",
    "title_akas": (
        "titleId STRING, ordering BIGINT, title STRING, region STRING, language STRING, "
        "types STRING, attributes STRING, isOriginalTitle STRING"
    ),
    "title_episode": "tconst STRING, parentTconst STRING, seasonNumber STRING, episodeNumber STRING",
    "title_principals": "tconst STRING, ordering BIGINT, nconst STRING, category STRING, job STRING",
    "name_basics": (
        "nconst STRING, primaryName STRING, birthYear STRING, deathYear STRING, "
        "primaryProfession STRING, knownForTitles STRING"
    ),
    "bollywood_films": (
        "Title STRING, Director STRING, Year BIGINT, Genre STRING, Release_Month STRING, "
        "Release_Date BIGINT, Cast STRING"
    ),
    "bollywood_actors": "Name STRING, Height_in_cm_ BIGINT",
    "bollywood_actress": "Name STRING, Height_in_cm_ BIGINT, Debut_aslead_role STRING",
}

#: Declared schema of the exported food-product documents.
FOOD_PRODUCTS = (
    "_id STRING, code STRING, product_name STRING, brands STRING, creator STRING, "
    "categories STRING, packaging STRING, manufacturing_places STRING, stores STRING, "
    "last_modified_t BIGINT"
)


class SchemaMismatch(ValueError):
    """A source's columns or types differ from its declared schema."""


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table as stored."""
    return spark.read.parquet(source_path(root, name))


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, root: str, name: str, ddl: str | None = None) -> DataFrame:
    """Read a source and insist that it has exactly the declared columns and types."""
    declared = StructType.fromDDL(ddl or MOVIE_SOURCES[name])
    df = read_table(spark, root, name)
    if _shape(df.schema) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: declared {_shape(declared)} but the source has {_shape(df.schema)}"
        )
    return df


class Sources:
    """Lazy access to the tables of one source folder by name."""

    def __init__(self, spark: SparkSession, root: str, declared: bool = True):
        self.spark = spark
        self.root = root
        self.declared = declared
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """The table, listed and schema-checked once per ``Sources`` object."""
        if name not in self._frames:
            if self.declared and name in MOVIE_SOURCES:
                df = read_declared(self.spark, self.root, name)
            elif self.declared and name == "food_products":
                df = read_declared(self.spark, self.root, name, FOOD_PRODUCTS)
            else:
                df = read_table(self.spark, self.root, name)
            self._frames[name] = df
        return self._frames[name]

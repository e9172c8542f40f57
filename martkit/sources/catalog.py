"""Writing tables, views and JSON-lines exports.

Every write goes to a new version folder under the output root
(``<namespace>.db/<table>/<version>``) and then repoints the catalog table
``namespace.table`` at it.  Nothing is ever deleted: a rerun replaces what the
table name resolves to, readers never see a half-written table, and a table can
be rebuilt from its own current contents.  Several tables can be moved together
(``publish_snapshot``): all versions are written first and repointed only when
every write has succeeded.  Row counts are gathered while writing through
``DataFrame.observe``, so reporting them costs no second pass.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.config import export_path, output_root

#: Independent table writes submitted at once; each is its own Spark job.
WRITE_PARALLELISM = 4


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def new_version() -> str:
    """A version folder name that sorts by write time and never repeats."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("v%Y%m%d%H%M%S%f") + "_" + uuid.uuid4().hex[:8]


def table_location(spark: SparkSession, namespace: str, table: str, version: str | None = None) -> str:
    """Folder of one version of a table (a fresh version when none is given)."""
    return f"{output_root(spark)}/{namespace}.db/{table}/{version or new_version()}"


def point_table(spark: SparkSession, namespace: str, table: str, path: str, fmt: str = "parquet",
                schema: StructType | None = None, layout: str = "") -> None:
    """(Re)register ``namespace.table`` as the data at ``path``; no data is touched.

    With ``schema`` the catalog takes it as given instead of inferring it from
    the files (which for text formats means reading all of them).  ``layout`` is a
    clause that says how the files are bucketed.
    """
    ensure_namespace(spark, namespace)
    ident = f"`{namespace}`.`{table}`"
    columns = f"({spark._jvm.org.apache.spark.sql.types.DataType.fromJson(schema.json()).toDDL()}) " if schema else ""
    spark.sql(f"DROP TABLE IF EXISTS {ident}")
    spark.sql(f"CREATE TABLE {ident} {columns}USING {fmt} {layout} LOCATION '{path}'")


def current_location(spark: SparkSession, namespace: str, table: str) -> str:
    """The folder ``namespace.table`` currently resolves to."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{table}`").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def _write_version(df: DataFrame, path: str, count: bool) -> int | None:
    obs = None
    if count:
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    df.write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"]) if obs is not None else None


def write_table(df: DataFrame, namespace: str, table: str, *, count: bool = False) -> int | None:
    """Replace ``namespace.table`` with ``df`` (a new version); optionally return the rows written.

    The count comes from an observation on the write itself, not a second job.
    """
    spark = df.sparkSession
    path = table_location(spark, namespace, table)
    rows = _write_version(df, path, count)
    point_table(spark, namespace, table, path)
    return rows


def write_bucketed(df: DataFrame, namespace: str, table: str, keys: list[str], buckets: int, *,
                   count: bool = False) -> int | None:
    """Replace ``namespace.table`` with a new version hash-bucketed and sorted by ``keys``.

    Tables bucketed the same way on the same keys join and aggregate on those
    keys without a shuffle.  Rows are dealt by the keys first, so each bucket is one
    file.  The version is written under a name of its own; only then does the
    public name move to its folder, so a failed write leaves the old table and a
    table can be rebuilt from itself.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    version = new_version()
    path, written = table_location(spark, namespace, table, version), f"`{namespace}`.`{table}_{version}`"
    df = df.repartition(buckets, *keys)
    obs = None
    if count:
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (df.write.mode("overwrite").format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
       .option("path", path).saveAsTable(written))
    columns = ", ".join(f"`{key}`" for key in keys)
    point_table(spark, namespace, table, path, schema=df.schema,
                layout=f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {buckets} BUCKETS")
    spark.sql(f"DROP TABLE {written}")
    return int(obs.get["rows"]) if obs is not None else None


def append_table(df: DataFrame, namespace: str, table: str, *, count: bool = False) -> int | None:
    """Add rows to the current version of ``namespace.table`` (existing files are kept)."""
    spark = df.sparkSession
    path = current_location(spark, namespace, table)
    obs = None
    if count:
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    df.write.mode("append").parquet(path)
    spark.catalog.refreshTable(f"`{namespace}`.`{table}`")
    return int(obs.get["rows"]) if obs is not None else None


def write_typed(df: DataFrame, ddl: str, namespace: str, table: str, mode: str = "overwrite") -> None:
    """Write rows under a declared schema: columns selected by name and cast to the declared types.

    ``mode='append'`` adds to the table when it exists and creates it otherwise.
    """
    schema = StructType.fromDDL(ddl)
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(f"`{namespace}`.`{table}`"):
        append_table(typed, namespace, table)
    else:
        write_table(typed, namespace, table)


def write_tables(frames: dict[str, DataFrame], namespace: str, *, count: bool = False,
                 parallelism: int = WRITE_PARALLELISM) -> dict[str, int | None]:
    """Replace several independent tables, submitting their jobs concurrently.

    Small tables rarely fill a cluster alone, so overlapping their jobs keeps
    executors busy; each write still replaces its table and counts while writing.
    """
    if frames:
        ensure_namespace(next(iter(frames.values())).sparkSession, namespace)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(write_table, df, namespace, name, count=count) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def read_written(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    return spark.table(f"`{namespace}`.`{table}`")


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], namespace: str) -> dict[str, str]:
    """Publish new versions of several tables together.

    Every version is written to its own new folder first (concurrently); only
    when all writes have succeeded are the catalog entries repointed, so either
    every table moves to its new version or none does.  Because the new folder
    differs from the one being read, a table may be rebuilt from itself.
    """
    ensure_namespace(spark, namespace)
    version = new_version()
    locations = {name: table_location(spark, namespace, name, version) for name in tables}
    with ThreadPoolExecutor(max_workers=WRITE_PARALLELISM) as pool:
        list(pool.map(lambda n: _write_version(tables[n], locations[n], False), tables))
    before = {name: current_location(spark, namespace, name) for name in tables
              if spark.catalog.tableExists(f"`{namespace}`.`{name}`")}
    moved = []
    try:
        for name, path in locations.items():
            moved.append(name)
            point_table(spark, namespace, name, path)
    except Exception:
        for name in moved:  # back to where each name pointed
            if name in before:
                point_table(spark, namespace, name, before[name])
            else:
                spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        raise
    return locations


def create_view(spark: SparkSession, namespace: str, view: str, select_sql: str) -> None:
    """Create or replace a persistent view; it re-reads its tables on every query."""
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{view}` AS {select_sql}")


def count_rows(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several frames in one job (one aggregate branch per frame)."""
    if not frames:
        return {}
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in frames.items()]
    return {r["name"]: int(r["n"]) for r in reduce(DataFrame.unionByName, parts).collect()}


def _path_exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p))


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write one JSON document per row (shards under a new folder ``path``); NULL fields are kept."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


EXPORTS = "exports"


def export_json(df: DataFrame, name: str) -> str:
    """Write JSON lines to a new version of export ``name`` and register it as ``exports.<name>``.

    The registered export is replaced on every run; earlier versions stay where they are.
    """
    spark = df.sparkSession
    path = write_json_lines(df, export_path(spark, name, new_version()))
    point_table(spark, EXPORTS, name, path, fmt="json", schema=df.schema)
    return path


def run_folder(now: _dt.datetime | None = None) -> str:
    """Folder name of a run started at ``now``: ``YYYY_MM_DD_HH_MM_SS``."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y_%m_%d_%H_%M_%S")


def new_run_folder(spark: SparkSession, parent: str) -> str:
    """A not-yet-used ``parent/YYYY_MM_DD_HH_MM_SS`` folder for a run starting now."""
    while True:
        path = f"{parent}/{run_folder()}"
        if not _path_exists(spark, path):
            return path
        time.sleep(1.0)


def write_table_and_json(df: DataFrame, namespace: str, table: str, export: str) -> DataFrame:
    """Write rows once to a table, then copy that written table to JSON lines.

    The JSON copy is made from the written table, not by re-running the plan, so
    both sinks hold identical rows even when the plan draws random values.
    """
    spark = df.sparkSession
    write_table(df, namespace, table)
    written = read_written(spark, namespace, table)
    export_json(written, export)
    return written

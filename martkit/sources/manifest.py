"""Populating a namespace from a manifest of table files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martkit.sources.catalog import publish_snapshot, read_written

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def load_database(spark: SparkSession, manifest: Mapping[str, str], namespace: str,
                  fmt: str = "parquet") -> DataFrame:
    """Write each ``table -> file`` of the manifest into ``namespace``; report rows per table.

    Reloading replaces the namespace: every table is overwritten, never appended,
    and tables missing from the new manifest do not linger.  All files are read and
    written before any name changes, so a failed reload leaves the old tables as
    they were; names that the manifest lacks are dropped last, and only from the catalog.
    """
    frames = {table: spark.read.format(fmt).load(path) for table, path in manifest.items()}
    publish_snapshot(spark, frames, namespace)
    for old in spark.catalog.listTables(namespace):
        if not old.isTemporary and old.name.lower() not in {t.lower() for t in manifest}:
            spark.sql(f"DROP {'VIEW' if old.tableType == 'VIEW' else 'TABLE'} `{namespace}`.`{old.name}`")
    return spark.createDataFrame([(t, read_written(spark, namespace, t).count()) for t in manifest], COUNT_SCHEMA)

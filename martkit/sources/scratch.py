"""Intermediate tables of iterated jobs, in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from martkit.config import checkpoint_root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A folder that nobody else uses."""
    return f"{checkpoint_root(spark)}/work/{name}-{uuid.uuid4().hex}"


#: Folders of the tables written here, by the frame that reads them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Setting that lets Spark delete what a query shuffled as soon as the query has ended.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back.

    What was shuffled for it is deleted at once, since nothing else can read it; Spark
    would keep it until the driver happens to collect garbage.
    """
    spark = df.sparkSession
    before = spark.conf.get(_TIDY, None)
    spark.conf.set(_TIDY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_TIDY) if before is None else spark.conf.set(_TIDY, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``write_once`` or ``stored`` returned; nothing may read them any more."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back.

    The plan behind it is cut off, so a loop's plan stays short and a lost executor
    repeats one step at most.
    """
    return write_once(df, scratch_folder(df.sparkSession, name))

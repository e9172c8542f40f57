"""Reading a source table as an unbounded stream of files.

A table stored as a folder of part files (``<name>.parquet/part-*.parquet``) is
streamed from that folder, so appended part files are picked up as they land.
A table stored as a single file is streamed from its parent folder, filtered to
the file's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


#: Files taken per micro-batch, so a large backlog drains in bounded batches.
MAX_FILES_PER_BATCH = 1000


def read_feed(spark: SparkSession, root: str, name: str, schema: str,
              max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = f"{root.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)

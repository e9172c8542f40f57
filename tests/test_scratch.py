"""Intermediate tables leave nothing behind but what is still read."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martkit.sources.scratch import discard, stored


def _shuffled(spark) -> set[str]:
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for folder in manager.localDirsString() for _, _, files in os.walk(folder) for name in files if name.startswith("shuffle_")}


def test_shuffled_rows_go_when_a_table_is_written(spark):
    before = _shuffled(spark)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert _shuffled(spark) <= before
    assert table.count() == 7


def test_discarded_tables_are_deleted(spark):
    kept, gone = (stored(spark.range(5), "numbers") for _ in range(2))
    folder = os.path.dirname(gone.inputFiles()[0].removeprefix("file:"))
    discard(gone)
    assert not os.path.exists(folder)
    assert kept.count() == 5

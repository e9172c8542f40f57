"""Versions of records with the time span in which each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.dedupe import keep_one_per_key
from martkit.operators.numbering import number_rows
from martkit.sources.scratch import stored


def version_history(rows: DataFrame, key: str, time: str) -> DataFrame:
    """One row per distinct (key, time): version from 1, valid_from, valid_to, and the other columns.

    A version is valid up to, but not including, valid_to, the key's next time; the newest has
    none.  Late and repeated rows change nothing; of different rows with the same key and
    time one is kept whole.  Rows without time are left out.

    All versions are numbered in one order, and each finds its successor by number, so the
    versions of one key never have to meet in one task.
    """
    versions = stored(number_rows(keep_one_per_key(rows.where(F.col(time).isNotNull()), [key, time]), key, time), "versions")
    first = stored(versions.groupBy(key).agg(F.min("number").alias("first")), "first").withColumnRenamed(key, "_key")
    after = versions.select((F.col("number") - 1).alias("number"), F.col(key).alias("_next"), F.col(time).alias("_time"))
    found = versions.join(after, "number", "left").join(first, F.col(key).eqNullSafe(F.col("_key")))
    valid_to = F.when(F.col("_next").eqNullSafe(F.col(key)), F.col("_time"))
    return found.select(key, (F.col("number") - F.col("first") + 1).alias("version"), F.col(time).alias("valid_from"), valid_to.alias("valid_to"),
                        *[c for c in rows.columns if c not in (key, time)])


def valid_at(history: DataFrame, wanted: DataFrame, key: str, at: str) -> DataFrame:
    """For every row of ``wanted`` (a key and a time) the version that was valid then; NULLs if there was none."""
    asked = wanted.select(F.col(key).alias("_key"), F.col(at).alias("_at")).distinct()
    match = (F.col(key) == F.col("_key")) & (F.col("valid_from") <= F.col("_at")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    found = asked.join(history, match, "left").drop(key)
    return found.withColumnsRenamed({"_key": key, "_at": at})

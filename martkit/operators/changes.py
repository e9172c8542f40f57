"""Set-based table changes: insert, update, delete and cascades over snapshots.

Each change takes table snapshots and returns new ones; nothing is mutated in
place.  Predicates follow SQL: a row whose predicate is NULL is neither updated
nor deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that may name only some columns; the others become NULL."""
    missing = [c for c in table.columns if c not in rows.columns]
    filled = rows.select(*rows.columns, *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in missing])
    typed = filled.select(*[F.col(c).cast(table.schema[c].dataType).alias(c) for c in table.columns])
    return table.unionByName(typed)


def upsert_rows(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows whose key is in ``rows`` and add the rest."""
    kept = table.join(rows.select(*keys).distinct(), list(keys), "left_anti")
    return insert_rows(kept, rows)


def update_where(table: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where the predicate is true; every right-hand side sees the old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return table.select(*[
        (F.when(hit, assignments[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
         if c in assignments else F.col(c))
        for c in table.columns
    ])


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; NULL keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def changed_count(predicate: Column) -> Column:
    """Aggregate counting the rows a change with this predicate touches."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))

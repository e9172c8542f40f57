"""Keeping one whole row per key.

A window with ``row_number`` would send every row of a key to one task, so a
key holding a third of the table would stall the job.  Instead the survivor is
chosen by an aggregate: the smallest struct of the remaining columns.  Spark
computes it partially on the map side, so a hot key ships one row per input
partition, and the choice is deterministic, which makes the job idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] | None = None) -> DataFrame:
    """One input row per distinct key tuple (NULL is a key value), columns in input order.

    ``prefer`` lists expressions ordered before the remaining columns; the row
    with the greatest preference wins.  Without it the survivor is the row with
    the smallest remaining columns.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    if prefer:
        ranks = [f"_rank{i}" for i in range(len(prefer))]
        packed = F.struct(*[p.alias(r) for p, r in zip(prefer, ranks)], *[F.col(c) for c in rest])
        chosen = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    else:
        chosen = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return chosen.select(*[F.col(k) for k in keys], *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)

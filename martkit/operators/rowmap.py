"""Applying a caller's per-row function that yields zero or more records.

This is the one place user Python runs inside tasks.  Rows travel to Python in
Arrow batches (``mapInArrow``), never one at a time, as plain Python values: a NULL
is None and whole numbers stay exact.  The function's output is checked against the
declared schema.  Prefer built-in column expressions
whenever the logic can be written with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: str | StructType) -> DataFrame:
    """One output record per item ``fn`` yields for each input row (possibly none)."""
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(out_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([rec for row in batch.to_pylist() for rec in fn(row)], schema=arrow)

    return df.mapInArrow(apply, out_schema)

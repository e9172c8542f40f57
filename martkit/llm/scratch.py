"""Intermediate tables in the shared checkpoint folder, and small helpers for Arrow tasks."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martkit.config import checkpoint_root
from martkit.sources.scratch import write_once


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder nobody else uses, under the folder in ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: later stages never repeat the work behind ``df``, also
    when executors are lost, and values drawn while computing it stay fixed.
    """
    return write_once(df, scratch_path(df.sparkSession, name))


#: Bytes of text that a task works on at a time.
AT_ONCE = 4 << 20


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``AT_ONCE`` bytes of the column text, or of one row."""
    for batch in batches:
        if "text" not in batch.schema.names:
            yield batch
            continue
        ends = np.cumsum(pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + AT_ONCE, "right")))
            yield batch.slice(low, high - low)
            low = high
    give_back()


def give_back() -> None:
    """Return memory that is free to the system.

    Spark keeps a Python worker for the tasks of later stages, which would otherwise run
    beside what the allocators still hold from this one.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


#: Called by tasks that read no tokens, to drop what a reused worker keeps for those that do.
FORGET: list[Callable[[], None]] = []


def limit_batches(spark: SparkSession) -> None:
    """Let Spark send at most ``AT_ONCE`` bytes to Python at a time, from now on in this session.

    By default it gathers 10,000 rows, which are very large buffers on both sides when rows
    hold whole documents.  A session that has set a limit of its own keeps it.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, f"{AT_ONCE}b")


def in_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Map the rows of ``df`` through ``function``, an Arrow batch of bounded size at a time."""
    limit_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from martkit.llm import scratch  # the worker's own module, not the copy of it that came with the task

        for forget in scratch.FORGET:
            forget()
        for batch in small(batches):
            if batch.num_rows:
                yield function(batch)
    return df.mapInArrow(run, schema)


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: crc32 of the key as text modulo ``folds``; NULL for a NULL key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def held_out(key: str, folds: int, remainder: int) -> Column:
    """Whether a row lies in the held-out fold; a row without key does not."""
    return F.coalesce(fold(key, folds) == remainder, F.lit(False))


#: Bits of the table that :func:`key_bits` returns: 2 MB, whatever the number of keys.
BITS = 1 << 24


def key_bits(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every value of ``keys`` (one long column) sets one bit.

    Tasks look rows up in it before a shuffle, so that most rows without a partner in a
    following join stay out of it.  When keys fill the bitmap more rows pass; the join
    still decides.  Each task combines its own keys to pieces of the bitmap first.
    """
    bit = F.shiftrightunsigned(F.col(keys.columns[0]), 40)
    piece = keys.dropna().groupBy(F.shiftright(bit, 15).alias("piece")).agg(F.bitmap_construct_agg(bit.bitwiseAND((1 << 15) - 1)).alias("bits"))
    out = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for row in piece.collect():
        out[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set in a bitmap of :func:`key_bits`."""
    bit = keys.view(np.uint64) >> np.uint64(40)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

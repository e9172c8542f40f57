"""Keeping a keyed table current from a stream, exactly once and without streaming state.

Each micro-batch is aggregated by itself, and its partial result per key is written
to its own ``batch_id=<n>`` partition of a log.  Sums and maxima combine in any
order, so reading the log with one more aggregation gives the value over all rows
so far, however late some of them came.  A batch that is replayed after a
failure finds its completed output and writes nothing; a write that died
half-way left only Spark's hidden temporary files, so the replay writes a fresh
attempt folder beside them.  Nothing is deleted.  Offsets live in the query's
checkpoint, so a restart neither loses nor re-counts input.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from martkit.config import output_root, stream_checkpoint


def feed_name(name: str, source: str) -> str:
    """A stable name for one job over one source, so different sources never share state."""
    return f"{name}_{hashlib.sha1(source.encode('utf-8')).hexdigest()[:12]}"


class PartialLog:
    """Partial results per key and micro-batch, under the output root."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{output_root(spark)}/streams/{name}/partials"

    def _fs_path(self, path: str):
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(sc._jsc.hadoopConfiguration()), p

    def _batch_done(self, batch_id: int) -> bool:
        fs, folder = self._fs_path(f"{self.path}/batch_id={batch_id}")
        if not fs.exists(folder):
            return False
        jvm = self.spark.sparkContext._jvm
        return any(fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
                   for st in fs.listStatus(folder) if st.isDirectory())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._batch_done(batch_id):
            return
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")

    def combined(self, keys: Sequence[str], *values: Column) -> DataFrame:
        """One row per key over all batches; ``values`` aggregate the partial results."""
        return self.spark.read.parquet(self.path).groupBy(*keys).agg(*values)


def drain(spark: SparkSession, name: str, source: str, feed: DataFrame,
          partial: Callable[[DataFrame], DataFrame]) -> PartialLog:
    """Process every file that ``feed`` has now, log ``partial`` of each micro-batch, and stop.

    The stream runs under a name derived from ``source``.  The checkpoint name also
    covers the log's location, so offsets recorded for one log are never replayed
    against another.
    """
    full = feed_name(name, source)
    log = PartialLog(spark, full)
    query = (feed.writeStream
             .foreachBatch(lambda batch, batch_id: log.write_batch(partial(batch), batch_id))
             .option("checkpointLocation", stream_checkpoint(spark, feed_name(full, log.path)))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return log

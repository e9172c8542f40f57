"""Token ids of a corpus in flat binary files, with 64-bit document offsets.

A store is a folder of shards.  Shard files hold little-endian numbers and nothing
else, so a reader memory-maps them:

* ``ids-*.bin``: the ids of all its documents end to end, unsigned, of 16 bits if the
  vocabulary fits and else of 32, as the manifest says;
* ``ends-*.bin``: unsigned 64-bit offsets into those ids, one more than documents;
* ``docs-*.bin``: the documents' ids, signed 64-bit.

Shards follow the order of document ids.  The manifest, a Parquet table, names the
files of each shard and its base: the number of ids in all shards before it, a
prefix sum over the shards.  A document's place in the whole corpus is its shard's
base plus its offset.  Each task attempt writes files of its own and the manifest
names those of the attempt that counted, so retried or doubled tasks do no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from martkit.llm.scratch import small
from martkit.llm.tokens import encoder, with_end

_MANIFEST = "shard long, ids string, ends string, docs string, width int, n_docs long, n_tokens long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) with a tokenizer file's content into a store; return its manifest.

    Rows go by ascending doc_id, a NULL id first; rows that share an id stay side by
    side, in the order of their texts' hashes.  A NULL text has just the end id.
    ``folder`` must be reachable from every executor.  An empty table gives an empty
    manifest.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, path = _open(folder)
        width = 2 if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        names = [f"{kind}-{shard:06d}-{uuid.uuid4().hex}.bin" for kind in ("ids", "ends", "docs")]
        n_docs = n_tokens = 0
        files = []
        for batch in small(batches):
            if not files:
                store.create_dir(path, recursive=True)
                files = [store.open_output_stream(f"{path}/{name}") for name in names]
                files[1].write(np.zeros(1, "<u8").tobytes())
            ids, offsets = with_end(*encoder(tokenizer).encode(batch["text"]), end_id)
            files[0].write(ids.astype(f"<u{width}", copy=False).tobytes())
            files[1].write((offsets[1:] + n_tokens).astype("<u8").tobytes())
            files[2].write(batch["doc_id"].cast(pa.int64()).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + len(ids)
        for file in files:
            file.close()
        if files:
            yield pa.RecordBatch.from_arrays([pa.array([shard]), *(pa.array([x]) for x in names), pa.array([width], pa.int32()), pa.array([n_docs]), pa.array([n_tokens])], names=["shard", "ids", "ends", "docs", "width", "n_docs", "n_tokens"])

    order = ["doc_id", F.xxhash64("text")]
    shards = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, _MANIFEST).toArrow().to_pandas()
    shards = shards.sort_values("shard")  # a row per shard
    shards["base"] = shards["n_tokens"].cumsum() - shards["n_tokens"]
    manifest = spark.createDataFrame(shards, f"{_MANIFEST}, base long") if len(shards) else spark.createDataFrame([], f"{_MANIFEST}, base long")
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A shard file as an array, memory-mapped where the store is a mounted file system."""
    store, path = _open(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with store.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each document of a store: doc_id, start, n_tokens and the crc32 of its ids as 32-bit numbers.

    start counts the ids of all documents before it.  A document without id has a
    NULL doc_id.
    """
    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            ids, ends, docs = (mapped(folder, row[k], kind) for k, kind in (("ids", f"<u{row['width']}"), ("ends", "<u8"), ("docs", "<i8")))
            for at in range(0, len(docs), 10_000):
                own = docs[at : at + 10_000]
                edge = ends[at : at + len(own) + 1].astype(np.int64)
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(edge, edge[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == -(1 << 63)), pa.array(edge[:-1] + row["base"]), pa.array(np.diff(edge)), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from read(batch)

    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = max(1, manifest.count())
    return manifest.repartitionByRange(shards, "shard").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

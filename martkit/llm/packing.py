"""Packing of documents into fixed-length training sequences by minimum bin slack.

Only documents longer than a sequence are cut.  What matters to the packing of a
piece is its length, so the plan is made over the number of pieces of each length:
at most ``capacity`` numbers, however large the corpus.  For one sequence after the
other, a subset-sum table in the bits of an integer finds the fullest combination of
available lengths that holds the longest piece left; the combination is removed as
often as its lengths last.  Spark then deals the pieces of each length to the places
that the plan has for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from martkit.llm.scratch import saved, small
from martkit.llm.tokens import encoder, with_end

#: Pieces of one length are numbered in this many independent groups.
GROUPS = 256
_PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest(counts: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """The fullest combination of available lengths with the longest one in it, as (length, how many).

    Bit s of ``sums`` says that some choice among the lengths seen so far adds up to
    s.  Lengths are taken from the longest down, and the search ends when the
    sequence can be filled.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    room = capacity - lengths[0]
    chosen = {lengths[0]: 1}
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        left = min(int(counts[length]) - (length == lengths[0]), room // length if length <= room else 0)
        size = 1
        while left > 0 and not sums >> room & 1:
            size = min(size, left)
            steps.append((length, size, sums))
            sums |= sums << length * size & mask
            left, size = left - size, size * 2
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    for length, size, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + size
            total -= length * size
    return sorted(chosen.items(), reverse=True)


def plan(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Places for all pieces: runs of (length, first piece, first sequence, offset, pieces per sequence).

    ``counts[n]`` is the number of pieces of length n.  Runs are sorted by length and
    first piece, the piece's number among those of its length.
    """
    counts, used = counts.copy(), np.zeros_like(counts)
    runs, sequence = [], 0
    while counts.any():
        combination = fullest(counts, capacity)
        times = min(int(counts[length]) // n for length, n in combination)
        offset = 0
        for length, n in combination:
            runs.append((length, int(used[length]), sequence, offset, n))
            used[length] += n * times
            counts[length] -= n * times
            offset += n * length
        sequence += times
    runs.sort()
    return dict(zip(("length", "first", "sequence", "offset", "each"), np.array(runs, np.int64).reshape(-1, 5).T))


def place(runs: dict[str, np.ndarray], length: np.ndarray, number: np.ndarray, stride: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, given their length and number among those of that length."""
    at = np.searchsorted(runs["length"] * stride + runs["first"], length * stride + number, "right") - 1
    beyond = number - runs["first"][at]
    return runs["sequence"][at] + beyond // runs["each"][at], runs["offset"][at] + beyond % runs["each"][at] * length


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens; a row per piece.

    ``tokenizer`` is the content of a tokenizer file.  A document's ids end with
    ``end_id``, so a NULL or empty text is a piece of one token.  Rows that share a
    doc_id, or have none, are packed as documents of their own.  Columns: doc_id,
    piece, start (the document's ids before the piece), length, ids_crc32,
    sequence_id, and offset, the piece's place in its sequence.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for batch in small(batches):
            ids, offsets = with_end(*encoder(tokenizer).encode(batch["text"]), end_id)
            ids, size = ids.astype("<u4", copy=False), np.diff(offsets)
            pieces = -(-size // capacity)
            owner = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(size[owner] - start, capacity)
            first = offsets[:-1][owner] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(first, first + length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + owner), batch["doc_id"].cast(pa.int64()).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                names=["row", "doc_id", "piece", "start", "length", "ids_crc32"])
            row += batch.num_rows

    pieces = saved(docs.select("doc_id", "text").mapInArrow(cut, _PIECES), "pieces").withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(GROUPS)))
    # at most capacity * GROUPS rows, whatever the corpus
    sizes = pieces.groupBy("length", "part").count().toPandas().sort_values(["length", "part"])
    counts = np.zeros(capacity + 1, np.int64)
    np.add.at(counts, sizes["length"].to_numpy(np.int64), sizes["count"].to_numpy(np.int64))
    runs = plan(counts, capacity)
    base = np.zeros((capacity + 1, GROUPS), np.int64)
    base[sizes["length"], sizes["part"]] = sizes["count"]
    base = np.cumsum(base, axis=1) - base

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, number = (batch[k].to_numpy() for k in ("length", "part", "number"))
            sequence, offset = place(runs, length, base[length, part] + number - 1)
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in out), pa.array(sequence), pa.array(offset)], names=[*out, "sequence_id", "offset"])

    out = ["doc_id", "piece", "start", "length", "ids_crc32"]
    numbered = pieces.withColumn("number", F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece")).cast("long"))
    return numbered.select(*out, "part", "number").mapInArrow(deal, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")

"""Training documents that repeat benchmark items, found by spaced seeds.

A seed is a hash of a few words that stand at fixed distances; a mask ignores the words
between them.  In a mask of stride s every s-th word counts.  Fewer than s changed words
leave one of the s classes of places untouched, so each number of changes that an
overlap may have gets the mask that it cannot break.  Seeds of benchmark items are looked
up at every position of every document; each hit puts item and document side by side,
and the overlap around it is verified word by word, allowing substitutions.

Benchmark items go to the tasks in blocks of bounded size, so any number of them can
be searched for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martkit.llm.bytetext import Words, mix, words
from martkit.llm.scratch import small

#: An overlap is long enough from this many words on, or if it is the whole item.
MIN_WORDS = 20
#: Of so many words of an overlap, one may differ.
ONE_IN = 5
#: Characters of benchmark text in one block.
BLOCK_CHARS = 8 << 20
#: Pairs of words that are compared at a time.
PAIRS_AT_ONCE = 1 << 21


@dataclass
class Items:
    """A block of benchmark items: their words, and their seeds sorted by hash with each seed's place."""

    ids: pa.Array
    word: np.ndarray
    of: np.ndarray
    seed: np.ndarray
    place: np.ndarray
    coarse: np.ndarray
    masks: list[tuple[int, int]]


def _seeds(word: np.ndarray, stride: int, weight: int) -> np.ndarray:
    """Hash of ``weight`` words, each ``stride`` after the last, from every position that has as many."""
    n = max(0, len(word) - stride * (weight - 1))
    out = np.full(n, stride, np.uint64)
    for i in range(weight):
        out = out * np.uint64(0xD1342543DE82EF95) + word[i * stride : i * stride + n]
    return mix(out)


def masks(size: int) -> list[tuple[int, int]]:
    """Stride and weight of the masks of which every overlap with an item of ``size`` words keeps one whole.

    A longer overlap than twice the least length has a half that is an overlap too, so
    only lengths below that need a mask.
    """
    least = min(size, MIN_WORDS)
    longest = min(size, 2 * MIN_WORDS - 1)
    changes = range(least // ONE_IN, longest // ONE_IN + 1)
    return [(d + 1, max(least, ONE_IN * d) // (d + 1)) for d in changes] if size else []


def prepare(ids: pa.Array, texts: pa.Array) -> Items:
    found = words(texts)
    text, seed, place = found.text_index(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    size = np.diff(found.of)
    used = {n: masks(n) for n in np.unique(np.minimum(size, 2 * MIN_WORDS)).tolist()}
    every = sorted({mask for own in used.values() for mask in own})
    for mask in every:
        stride, weight = mask
        needs = np.isin(np.minimum(size, 2 * MIN_WORDS), [n for n, own in used.items() if mask in own])
        own = _seeds(found.hash, stride, weight)
        at = np.arange(len(own))
        within = (text[at] == text[at + stride * (weight - 1)]) & needs[text[at]]
        seed.append(own[within])
        place.append(at[within])
    seed, place = np.concatenate(seed), np.concatenate(place)
    order = np.argsort(seed, kind="stable")
    coarse = np.zeros(1 << 22, bool)
    coarse[seed >> np.uint64(42)] = True
    return Items(ids.cast(pa.int64()), found.hash, found.of, seed[order], place[order], coarse, every)


def _overlap(same: np.ndarray, least: int) -> tuple[int, int, int] | None:
    """Start, end and agreeing words of a run of at least ``least`` words with few enough differences.

    That is the run in which agreement outweighs difference the most, a difference
    weighing as much as the agreements asked for beside it.  If it is too short, the
    longest run of all counts, whose ends may differ.
    """
    score = np.concatenate([[0], np.cumsum(np.where(same, 1, 1 - ONE_IN))])
    low = np.minimum.accumulate(score)
    end = int(np.argmax(score - low))
    start = int(np.flatnonzero(score[: end + 1] == low[end])[-1])
    if end - start < least:
        # for each end, the earliest start from which the score does not fall
        starts = np.searchsorted(-low, -score)
        end = int(np.argmax(np.arange(len(score)) - starts))
        start = int(starts[end])
    return (start, end, int(same[start:end].sum())) if end - start >= least else None


def _spread(count: np.ndarray) -> np.ndarray:
    """0 .. n-1 for each n in ``count``, one after the other."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def _enough_alike(found: Words, items: Items, cells: np.ndarray) -> np.ndarray:
    """Those of the cells (text, item, shift) in which as many words agree as an overlap needs."""
    text, item, shift = cells.T
    low = np.maximum(items.of[item], found.of[text] - shift)
    size = np.minimum(items.of[item + 1], found.of[text + 1] - shift) - low
    least = np.minimum(MIN_WORDS, items.of[item + 1] - items.of[item])
    keep = size >= least
    cells, low, size, shift, need = cells[keep], low[keep], size[keep], shift[keep], (least - least // ONE_IN)[keep]
    same = np.zeros(len(cells), np.int64)
    part = np.cumsum(size) // PAIRS_AT_ONCE
    for k in np.unique(part):
        a, b = np.searchsorted(part, [k, k + 1])
        at = np.repeat(low[a:b], size[a:b]) + _spread(size[a:b])
        equal = items.word[at] == found.hash[at + np.repeat(shift[a:b], size[a:b])]
        same[a:b] = np.add.reduceat(equal, np.cumsum(size[a:b]) - size[a:b], dtype=np.int64)
    return cells[same >= need]


def overlaps(texts: pa.Array, items: Items) -> list[tuple[int, int, int, int, int, int]]:
    """Verified overlaps: text, item, first word in the text and in the item, words, agreeing words.

    The longest for each text and item.
    """
    found = words(texts)
    text = found.text_index()
    item_of = np.searchsorted(items.of, np.arange(len(items.word)), "right") - 1
    cells = [np.zeros((0, 3), np.int64)]
    for stride, weight in items.masks:
        seed = _seeds(found.hash, stride, weight)
        at = np.flatnonzero(items.coarse[seed >> np.uint64(42)])
        at = at[text[at] == text[at + stride * (weight - 1)]]
        low, high = (np.searchsorted(items.seed, seed[at], side) for side in ("left", "right"))
        count = high - low
        here = np.repeat(at, count)
        there = items.place[np.repeat(low, count) + _spread(count)]
        cells.append(np.stack([text[here], item_of[there], here - there], 1))
    best = {}
    for t, i, shift in _enough_alike(found, items, np.unique(np.concatenate(cells), axis=0)).tolist():
        a = max(items.of[i], found.of[t] - shift)
        b = min(items.of[i + 1], found.of[t + 1] - shift)
        if run := _overlap(items.word[a:b] == found.hash[a + shift : b + shift], min(MIN_WORDS, items.of[i + 1] - items.of[i])):
            start, end, same = run
            row = (end - start, same, -int(a + shift + start - found.of[t]), -int(a + start - items.of[i]))
            best[t, i] = max(best.get((t, i), row), row)
    return [(t, i, -row[2], -row[3], row[0], row[1]) for (t, i), row in sorted(best.items())]


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for k in range(n):
        block = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) if n > 1 else items).toArrow().combine_chunks()
        if len(block):
            yield prepare(*(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in block.columns))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document of ``docs`` (doc_id, text) and item of ``benchmark`` (item_id, text) that it repeats.

    An overlap has at least 20 words, or the whole of a shorter item, of which four in
    five agree place by place; letter case (A-Z) does not matter.  Columns: doc_id,
    item_id, doc_word and item_word (where it begins), n_words, n_same.  NULL and
    wordless texts overlap with nothing.  An item of one to four words is in every document
    that has just these words in a row.  Rows that share an id are searched and reported each.
    """
    schema = "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_same long"
    spark, found = docs.sparkSession, None
    for items in _blocks(benchmark):
        block = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in small(batches):
                rows = np.array(overlaps(batch["text"], block.value), np.int64).reshape(-1, 6).T
                own = [batch["doc_id"].cast(pa.int64()).take(pa.array(rows[0])), block.value.ids.take(pa.array(rows[1])), *map(pa.array, rows[2:])]
                yield pa.RecordBatch.from_arrays(own, names=["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_same"])

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], schema)


def without_overlaps(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """``docs``, all columns, without the documents that :func:`benchmark_overlaps` reports.

    Items of fewer than ``shortest`` words are not searched for: ordinary texts have them too.
    """
    for items in _blocks(benchmark.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= shortest)):
        block = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in small(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[row[0] for row in overlaps(batch["text"], block.value)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs

"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

A line is normalised to its words: letters and digits, A-Z in lower case.  Equal lines
are one from there on.  Others are similar if few words have to be edited to turn one
into the other.  An edit breaks at most three of a line's runs of three neighbouring words,
so similar lines share one among the few runs that come first in an order common to all
lines; the longest runs do, as they are the rarest.  Very short lines share a pair of words
instead.  Runs that the same lines have make one group.  The lines of a group are put in
the order of a 64-bit SimHash of their words, in which every digit is alike, and then in the
order of its other half.  This brings similar lines side by side, and comparing neighbours
connects most of them.  Then all lines that are in a group together and not connected yet
are compared.  Of lines that are connected, the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from martkit.llm.bytetext import FOLDED_BYTES, Words, hash_spans, mix, words
from martkit.llm.components import connected_components
from martkit.llm.scratch import has_bit, in_batches, key_bits, saved
from martkit.sources.scratch import discard

#: Lines of fewer words than this count as repeated only within their document.  Where a
#: script has no spaces, each character is compared as a word but has a part of a word's size.
SHORT = 4
#: Part of the words that must stay when one line is edited into the other.
SIMILAR = 0.8
#: Lines of up to so many words are found by pairs of words, those from there on by runs of three.
PAIRED = 6
#: Bits in which the SimHashes of neighbours may differ to be compared early.
NEAR_BITS = 16
#: Columns that tell which words occur an odd number of times in a line.
ODD = ("odd0", "odd1", "odd2", "odd3")
#: Runs of words are dealt into bins, about one for so many words of the corpus, and the bins into
#: passes over the texts, so that only a part of all runs is on disk at a time.
BIN_WORDS, BIN_PASSES = 1 << 19, 2

_KIND = np.zeros(256, bool)
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _KIND[128:] = True
#: Size in quarters of a word, by its first two bytes.
_QUARTERS = np.full((256, 256), 4, np.uint8)
_QUARTERS[0xE3, 0x81:] = _QUARTERS[0xE4:0xEA] = _QUARTERS[0xF0, 0xA0:0xB4] = 2  # kana and ideographs
_QUARTERS[0xE0, 0xB8:0xBC] = _QUARTERS[0xE1, 0x80:0x83] = _QUARTERS[0xE1, 0x9E:0xA0] = 1  # Thai, Lao, Burmese, Khmer
_QUARTERS[0xE3, 0x80] = _QUARTERS[0xEF, 0xBC:0xBE] = 1  # their punctuation
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_ALIKE = FOLDED_BYTES.copy()
_ALIKE[48:58] = _ALIKE[48]
#: For each byte a number with one byte for each of its bits.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def _single_characters(found: Words) -> Words:
    """The same words, but each character of a script without spaces by itself."""
    data = found.data
    at = np.flatnonzero(data[:-1] >= 0xE0)
    at = at[_QUARTERS[data[at], data[at + 1]] < 4]
    if not len(at):
        return found
    after = at + np.where(data[at] == 0xF0, 4, 3)
    after = after[after < found.end[np.searchsorted(found.start, at, "right") - 1]]
    start = np.unique(np.concatenate([found.start, at, after]))
    end = np.minimum(found.end[np.searchsorted(found.start, start, "right") - 1], np.append(start[1:], len(data)))
    of = np.searchsorted(start, np.append(found.start, len(data))[found.of])
    return Words(data, hash_spans(data, start, end, FOLDED_BYTES), start, end, of)


def _short(found: Words, first: np.ndarray) -> np.ndarray:
    """Whether each line has a size under SHORT words."""
    second = np.minimum(found.start + 1, len(found.data) - 1)
    size = np.concatenate([[0], np.cumsum(_QUARTERS[found.data[found.start], found.data[second]], dtype=np.int64)])
    return np.diff(size[first]) < 4 * SHORT


def _lines(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each line (the end included), each line's text, and its number there."""
    found = _single_characters(words(texts, kind=_KIND))
    sizes = np.diff(np.concatenate([[0], np.cumsum([0 if t is None else t for t in pa.compute.binary_length(texts).to_pylist()])]))
    ends = np.cumsum(sizes)
    start = np.union1d(np.flatnonzero(found.data == 10) + 1, (ends - sizes)[sizes > 0])
    start = start[start < len(found.data)] if len(found.data) else start[:0]
    text = np.searchsorted(ends, start, "right")
    first = np.searchsorted(found.start, np.append(start, len(found.data)))
    number = np.arange(len(start)) - np.searchsorted(text, text)
    return found, first, text, number


def _without_numbers(found: Words) -> np.ndarray:
    """Hashes of the words with every digit alike."""
    word = found.hash.copy()
    at = np.searchsorted(found.start, np.flatnonzero(_DIGIT[found.data]), "right") - 1
    at = at[np.diff(at, prepend=-1) > 0]
    word[at] = hash_spans(found.data, found.start[at], found.end[at], _ALIKE)
    return word


def simhash(word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """64-bit SimHash of the words between each two offsets; no offset may repeat."""
    if len(first) < 2:
        return np.empty(0, np.uint64)
    # each 64-bit sum holds eight counters of 8 bits, so a longer line is summed in parts of 255 words
    size = np.diff(first)
    parts = -(-size // 255)
    own = np.cumsum(parts) - parts
    start = np.repeat(first[:-1] - first[0] - 255 * own, parts) + 255 * np.arange(parts.sum())
    octets = word[first[0] : first[-1]].view(np.uint8).reshape(-1, 8)
    out = np.empty((len(size), 8), np.uint8)
    for k in range(8):
        ones = np.add.reduceat(_COUNTERS[octets[:, k]], start).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(ones, own, axis=0, dtype=np.int32) if len(ones) > len(size) else ones.astype(np.int32)
        out[:, k] = np.packbits(2 * ones > size[:, None], axis=1)[:, 0]
    return out.view(np.uint64)[:, 0]


def _keys(found: Words, first: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Key of each line: a hash of its words, and of its document too if it is short."""
    key = hash_spans(found.hash, first[:-1], first[1:])
    short = _short(found, first)
    key[short] = hash_spans(np.stack([key[short], owner[short]], 1).ravel(), np.arange(0, 2 * short.sum(), 2), np.arange(2, 2 * short.sum() + 2, 2))
    return key.view(np.int64)


def _odd_words(found: Words, first: np.ndarray) -> list[np.ndarray]:
    """256 bits for the words between each two offsets, as ODD numbers: whether each 256th of all words occurs an odd number of times.

    An edit replaces one word at most and so changes two bits at most.
    """
    if len(first) < 2:
        return [np.empty(0, np.uint64)] * len(ODD)
    word = found.hash[: first[-1]]
    bit = np.uint64(1) << (word >> np.uint64(56) & np.uint64(63))
    return [np.bitwise_xor.reduceat(np.where(word >> np.uint64(62) == k, bit, np.uint64(0)), first[:-1]) for k in range(len(ODD))]


def _longest_first(value: np.ndarray, length: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Order by line, then falling length (up to 511 bytes), then value."""
    room = 55 - int(line[-1:].sum()).bit_length()
    length = np.minimum(length, 511)
    if room >= 32:  # sorting one number is much faster; its last bits are the first of value
        packed = (line << 9 | 511 - length).astype(np.uint64) << np.uint64(room) | value >> np.uint64(64 - room)
        order = np.argsort(packed)
        packed, value_there = packed[order], value[order]
        if not ((packed[1:] == packed[:-1]) & (value_there[1:] != value_there[:-1])).any():
            return order
    return np.lexsort((value, -length, line))


def _telling_runs(found: Words, first: np.ndarray, lines: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``words`` neighbouring words of which similar lines share one, as hashes, with the index of their line.

    If so many edits are allowed that they can break n runs of a line, one of its first
    n + 1 runs is left.  An edit breaks a run for each of its words, or one less if it adds a
    word.  Edits that a longer line allows on top are such ones at least in part.
    """
    size = first[lines + 1] - first[lines]
    runs = np.maximum(size - words + 1, 0)
    before = np.cumsum(runs) - runs
    line = np.repeat(np.arange(len(lines)), runs)
    at = np.arange(len(line)) - before[line] + first[lines][line]
    value, length = found.hash[at], found.end[at] - found.start[at]
    for k in range(1, words):
        value = value * np.uint64(3) + found.hash[at + k]
        length += found.end[at + k] - found.start[at + k]
    value = mix(value)
    # a run that comes again is another one
    order = _longest_first(value, length, line)
    value, line = value[order], line[order]
    new = np.ones(len(line), bool)
    new[1:] = (value[1:] != value[:-1]) | (line[1:] != line[:-1])
    place = np.arange(len(line))
    again = place - np.maximum.accumulate(np.where(new, place, 0))
    broken = np.max([words * np.floor((1 - SIMILAR) * (size + more) + 1e-9).astype(np.int64) - more for more in range(5)], axis=0)
    keep = place - before[line] <= broken[line]
    return mix(value[keep] + again[keep].astype(np.uint64)), lines[line[keep]]


def _telling(found: Words, first: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of three words, which few unlike lines share, and pairs for lines so short that edits can break all others."""
    size = first[lines + 1] - first[lines]
    parts = [_telling_runs(found, first, lines[size <= PAIRED], 2), _telling_runs(found, first, lines[size >= PAIRED], 3)]
    return tuple(map(np.concatenate, zip(*parts)))


def _binned(run: np.ndarray, key: np.ndarray, bins: int, turn: int) -> pa.RecordBatch:
    """Runs and the keys of their lines, a row for each bin of runs that has its turn."""
    own = (run >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    mine = np.flatnonzero(own % np.uint64(BIN_PASSES) == turn)
    mine = mine[np.argsort(own[mine], kind="stable")]
    there, start = np.unique(own[mine], return_index=True)
    offsets = pa.py_buffer((8 * np.append(start, len(mine))).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(there), [None, offsets, pa.py_buffer(x[mine])]) for x in (run, key)]
    return pa.RecordBatch.from_arrays([pa.array(there.view(np.int64)), *packed], names=["bin", "runs", "keys"])


def _shared(table: pa.Table) -> pa.Table:
    """(group, key) for the lines of a bin that share a run; runs that the same lines have are one group."""
    run, key = (np.frombuffer(b"".join(table[name].to_pylist()), np.uint64) for name in ("runs", "keys"))
    order = np.argsort(run)
    run, key = run[order], key[order]
    same = run[1:] == run[:-1]
    run, key = _distinct(*(x[np.append(same, False) | np.insert(same, 0, False)] for x in (run, key)))
    start = np.flatnonzero(np.diff(run, prepend=~run[:1]))
    size = np.diff(np.append(start, len(run)))
    group = np.repeat(mix(np.add.reduceat(mix(key), start)), size) if len(run) else run
    several = np.repeat(size > 1, size)
    group, key = _distinct(group[several], key[several])
    return pa.table({"group": group.view(np.int64), "key": key.view(np.int64)})


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of values once, in order."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    found, first, text, number = _lines(batch["text"])
    row = batch["row"].to_numpy()
    size = np.diff(first)
    keep = size > 0
    size[_short(found, first)] = 0  # only equal ones count as repeated
    key = _keys(found, first, row[text].view(np.uint64))[keep]
    bounds = np.append(first[:-1][keep], first[-1]) if keep.any() else np.zeros(1, np.int64)
    sketch = simhash(_without_numbers(found), bounds).view(np.int64)
    columns = [row[text][keep], number[keep].astype(np.int32), key, sketch, *(odd.view(np.int64) for odd in _odd_words(found, bounds)), size[keep].astype(np.int32)]
    doc = batch["doc_id"].cast(pa.int64()).take(pa.array(text[keep]))
    return pa.RecordBatch.from_arrays([doc, *map(pa.array, columns)], names=["doc_id", "row", "line", "key", "sketch", *ODD, "n_words"])


def _verified(docs: DataFrame, distinct: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of line keys whose words are similar enough, by edit distance.

    ``distinct`` names for each key a document (row) that has the line; only such documents are read.
    """
    pairs = saved(pairs, "line-pairs")
    wanted = saved(distinct.join(pairs.select("a").union(pairs.select("b")).distinct(), F.col("key") == F.col("a"), "left_semi").select("key", "row"), "wanted-lines")
    bits, holders = key_bits(wanted.select("key")), key_bits(wanted.select("row"))

    def spell(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Lines as strings with one character for each word."""
        batch = batch.filter(pa.array(has_bit(holders, batch["row"].to_numpy())))
        found, first, text, _ = _lines(batch["text"])
        key = _keys(found, first, np.zeros(len(text), np.uint64))
        pick = np.flatnonzero(has_bit(bits, key) & ~_short(found, first))
        pick = pick[np.unique(key[pick], return_index=True)[1]]
        letters = (found.hash % np.uint64(1_000_000) + np.uint64(0x10000)).astype("<u4")
        spelt = [letters[first[i] : first[i + 1]].tobytes().decode("utf-32-le") for i in pick]
        return pa.RecordBatch.from_arrays([pa.array(key[pick]), pa.array(spelt, pa.string())], names=["key", "words"])

    spelt = in_batches(docs.select("text", "row"), spell, "key long, words string").join(wanted, "key", "left_semi").groupBy("key").agg(F.min("words").alias("words"))
    spelt = saved(spelt, "line-words")
    sides = pairs.join(spelt.select(F.col("key").alias("a"), F.col("words").alias("words_a")), "a").join(spelt.select(F.col("key").alias("b"), F.col("words").alias("words_b")), "b")
    longer, shorter = (f(F.length("words_a"), F.length("words_b")) for f in (F.greatest, F.least))
    # with a limit, levenshtein stops early and gives -1 beyond it
    edits = F.call_function("levenshtein", "words_a", "words_b", F.floor((1 - SIMILAR) * longer + 1e-9).cast("int"))
    alike = F.when(shorter < SIMILAR * longer, False).otherwise(edits >= 0)
    found = saved(sides.where(alike).select("a", "b"), "similar-lines")
    discard(pairs, wanted, spelt)
    return found


def _similar_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Verified links (a, b) between keys of different lines, enough to connect every group.

    Large groups of similar lines would make very many pairs.  So each line is first
    compared with its neighbours by SimHash, which connects most of a group; then pairs
    are sought only between lines that are not connected yet.
    """
    distinct = lines.where("n_words > 0").groupBy("key").agg(*(F.min(c).alias(c) for c in ("sketch", *ODD, "n_words", "row")))
    distinct = saved(distinct, "distinct-lines")
    holders = key_bits(distinct.select(F.col("key").bitwiseXOR(F.col("row"))))

    bins = BIN_PASSES * (1 + (distinct.agg(F.sum("n_words")).first()[0] or 0) // (BIN_PASSES * BIN_WORDS))

    def sign(batch: pa.RecordBatch, turn: int) -> pa.RecordBatch:
        found, first, text, _ = _lines(batch["text"])
        key = _keys(found, first, np.zeros(len(text), np.uint64))
        pick = np.flatnonzero(~_short(found, first) & has_bit(holders, key ^ batch["row"].to_numpy()[text]))
        run, line = _telling(found, first, pick[np.unique(key[pick], return_index=True)[1]])
        return _binned(run, key[line], bins, turn)

    # most runs of words are in one line only, and similar lines share many; runs in the same lines count once
    parts = []
    for turn in range(BIN_PASSES):
        signed = in_batches(docs.select("text", "row"), partial(sign, turn=turn), "bin long, runs binary, keys binary")
        parts.append(saved(signed.groupBy("bin").applyInArrow(_shared, "group long, key long"), "shared-bins"))
    shared = saved(reduce(DataFrame.union, parts).distinct().join(distinct.select("key", "sketch"), "key"), "shared-runs")
    discard(*parts)

    def apart(column: str) -> Column:
        return F.bit_count(F.col(f"{column}_a").bitwiseXOR(F.col(f"{column}_b")))

    def beside(order: Column) -> DataFrame:
        place = Window.partitionBy("group").orderBy(order, "key")
        near = shared.select(F.col("key").alias("a"), F.col("sketch").alias("sketch_a"), F.lead("key").over(place).alias("b"), F.lead("sketch").over(place).alias("sketch_b"))
        return near.where(apart("sketch") <= NEAR_BITS).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    turned = F.shiftleft("sketch", 32).bitwiseOR(F.shiftrightunsigned("sketch", 32))
    links = _verified(docs, distinct, beside(F.col("sketch")).union(beside(turned)).distinct())

    roots = connected_components(links)
    group = Window.partitionBy("group")
    unlinked = shared.drop("sketch").join(roots, "key", "left").withColumn("of", F.coalesce("root", "key")).drop("root")
    unlinked = unlinked.select("*", F.min("of").over(group).alias("low"), F.max("of").over(group).alias("high")).where("low < high").drop("low", "high").join(distinct.drop("sketch", "row"), "key")
    unlinked = saved(unlinked, "open-groups")
    discard(shared)
    left, right = (unlinked.select("group", F.col("key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("of", *ODD, "n_words"))) for side in "ab")
    longer = F.greatest("n_words_a", "n_words_b")
    edits = F.floor((1 - SIMILAR) * longer + 1e-9)
    able = (F.col("of_a") < F.col("of_b")) & (longer - F.least("n_words_a", "n_words_b") <= edits) & (reduce(Column.__add__, map(apart, ODD)) <= 2 * edits)
    more = _verified(docs, distinct, left.join(right, "group").where(able).select("a", "b").distinct())
    discard(unlinked, distinct)
    return links.unionByName(more)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(row, drop) for each document of ``docs`` (doc_id, text, row) with lines to remove: their numbers, from 0.

    ``row`` is a long that names the document.
    """
    lines = saved(in_batches(docs.select("doc_id", "text", "row"), _measure, f"doc_id long, row long, line int, key long, sketch long, {' long, '.join(ODD)} long, n_words int"), "lines")
    roots = connected_components(_similar_lines(docs, lines))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row", "line")
    groups = lines.groupBy("key").agg(F.min(place).alias("place"), F.count("*").alias("n")).join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = saved(groups, "line-groups")
    first = groups.groupBy("root").agg(F.min("place").alias("kept"), F.sum("n").alias("copies")).where("copies > 1")
    kept = groups.join(first, "root").select("key", F.col("kept.row").alias("kept_row"), F.col("kept.line").alias("kept_line"))
    extra = lines.select("row", "line", "key").join(kept, "key").where("row <> kept_row or line <> kept_line")
    return extra.groupBy("row").agg(F.collect_set("line").alias("drop"))


def _cut(docs: DataFrame, finish: Callable[[pa.RecordBatch, pa.Array, np.ndarray], pa.RecordBatch], schema: T.StructType) -> DataFrame:
    """Take repeated lines out; ``finish`` gets each batch, its new texts and how many lines each lost."""
    named = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    drops = repeated_lines(named.select("doc_id", "text", F.col("__row").alias("row"))).select(F.col("row").alias("__row"), F.col("drop").alias("__drop"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, drops = batch["text"], batch["__drop"]
        removed = pa.compute.list_value_length(drops).fill_null(0).to_numpy()
        left = []
        for i in np.flatnonzero(removed):
            drop = set(drops[i].as_py())
            left.append("\n".join(x for k, x in enumerate(texts[i].as_py().split("\n")) if k not in drop))
        texts = pa.compute.replace_with_mask(texts, pa.array(removed > 0), pa.array(left, texts.type))
        return finish(batch, texts, removed)

    return in_batches(named.join(drops, "__row", "left"), cut, schema)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) without repeated lines: doc_id, n_lines, n_removed, text.

    Of equal or similar lines the occurrence with the smallest doc_id stays.  Lines
    under four words (eight characters in Chinese or Japanese, sixteen in Thai) are removed only if their own document has them before; lines
    without letters and digits always stay.  A NULL text stays NULL, with no lines.
    A copy of another document can end up with an empty text.  Rows that share both
    doc_id and text are one document, kept as often as it comes.
    """
    def finish(batch: pa.RecordBatch, texts: pa.Array, removed: np.ndarray) -> pa.RecordBatch:
        lines = pa.compute.add(pa.compute.count_substring(batch["text"], "\n"), 1).fill_null(0).cast(pa.int64())
        return pa.RecordBatch.from_arrays([batch["doc_id"], lines, pa.array(removed.astype(np.int64)), texts], names=["doc_id", "n_lines", "n_removed", "text"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _cut(docs, finish, T._parse_datatype_string("doc_id long, n_lines long, n_removed long, text string"))


def keep_new_text(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with repeated lines taken out of text.

    Documents that lose lines and have no letter or digit left are gone: what they said
    is in another document.
    """
    names = docs.columns

    def finish(batch: pa.RecordBatch, texts: pa.Array, removed: np.ndarray) -> pa.RecordBatch:
        keep = removed == 0
        for i in np.flatnonzero(removed):
            keep[i] = any(map(str.isalnum, texts[i].as_py()))
        columns = [texts if name == "text" else batch[name] for name in names]
        return pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep))

    return _cut(docs, finish, docs.schema)

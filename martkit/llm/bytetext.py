"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A text column is one run of UTF-8 bytes plus offsets, so words of a whole batch
are found and hashed at once instead of string by string.  A word's hash is a
polynomial over random byte values modulo 2**64, taken from running sums; it
depends on the word's bytes alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEGMENT = 1 << 20
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

_BYTE_VALUES = np.random.default_rng(20240611).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
EXACT_BYTES = _BYTE_VALUES
FOLDED_BYTES = _BYTE_VALUES[LOWER]

#: Bytes of a word: everything but space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: Bytes of a run of letters: ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def _power(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length-1) modulo 2**64, kept and doubled on demand."""
    have = _powers[base]
    while len(have) < length:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _powers[base] = have if len(have) <= 4 * _SEGMENT else have[: 4 * _SEGMENT]
    return have[:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each text, the end included; a NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch in order: hash, first byte and end byte; ``of[i]:of[i+1]`` are those of text i."""

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    of: np.ndarray
    stem: np.ndarray | None = None

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.of) - 1), np.diff(self.of))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Hash of data[start:end] for sorted, non-overlapping spans of bytes, or of 64-bit numbers without ``values``."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + _SEGMENT, "right")))
        high = end[to - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        part = data[low:high] if values is None else values[data[low:high]]
        np.cumsum(part * _power(_BASE, high - low), out=sums[1:])
        a, b = start[at:to] - low, end[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * _power(_INVERSE, high - low)[a]
        at = to
    return mix(out)


def words(column: pa.Array, *, kind: np.ndarray = NOT_SPACE, values: np.ndarray = FOLDED_BYTES, stem: int = 0) -> Words:
    """Words of every text: maximal runs of ``kind`` bytes, A-Z folded to lower case in the hash.

    With ``stem`` the hash of each word's first ``stem`` bytes comes too.
    """
    data, offsets = raw(column)
    inside = kind[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = offsets[:-1][np.diff(offsets) > 0]
    first[cut] = inside[cut]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[offsets[1:][np.diff(offsets) > 0] - 1] = inside[offsets[1:][np.diff(offsets) > 0] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    found = Words(data, hash_spans(data, start, end, values), start, end, np.searchsorted(start, offsets))
    if stem:
        found.stem = hash_spans(data, start, np.minimum(end, start + stem), values)
    return found


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the text of each.

    A text of fewer words gives one shingle of all its words; one without words, none.
    """
    count = np.diff(found.of)
    n = len(found.hash)
    text = found.text_index()
    whole = max(0, n - size + 1)
    out = np.zeros(whole, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD1342543DE82EF95) + found.hash[i : i + whole]
    fits = text[:whole] == text[size - 1 :] if n >= size else np.zeros(0, bool)
    owner, value = text[:whole][fits], out[fits]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        small = np.empty(len(short), np.uint64)
        for k, i in enumerate(short):
            h = size + 1 + int(count[i])
            for w in found.hash[found.of[i] : found.of[i + 1]].tolist():
                h = (h * 0xD1342543DE82EF95 + w) % (1 << 64)
            small[k] = h
        owner, value = np.concatenate([owner, short]), np.concatenate([value, small])
        order = np.argsort(owner, kind="stable")
        owner, value = owner[order], value[order]
    return mix(value), owner


def distinct_per_text(value: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, sorted within the text; ``owner`` is sorted."""
    if not len(value):
        return value, owner
    ends = np.flatnonzero(np.diff(owner)) + 1
    value = value.copy()
    for part in np.split(value, ends):
        part.sort()
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[keep], owner[keep]

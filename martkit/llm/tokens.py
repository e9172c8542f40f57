"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Byte-pair tokenizers split a text before they merge, and never join a word with the
white space or punctuation after it.  So a text is cut there, each
distinct chunk is encoded by the ``tokenizers`` library once, and a text's ids are
the ids of its chunks in order: the same ids as encoding it whole, at the price of
the distinct chunks.  This holds for tokenizers whose splitting treats a single
space or line break before a word, and a mark after one, as the start of a new piece; see
:func:`same_as_whole` for a check of a given file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from martkit.llm.bytetext import EXACT_BYTES, hash_spans, raw
from martkit.llm.scratch import FORGET

#: Distinct chunks a worker keeps before it starts its memory afresh.
MEMORY = 2_000_000
_SEGMENT = 2 << 20
_MARK, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_MARK[list(b"!\"#$%&()*+,-./:;<=>?@[]^_`{}~")] = True
_LETTER[65:91] = _LETTER[97:123] = True
_encoders: dict[int, ChunkEncoder] = {}
FORGET.append(_encoders.clear)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which is what tasks get: executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(content: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file's content."""
    key = hash(content)
    if key not in _encoders:
        _encoders[key] = ChunkEncoder(Tokenizer.from_str(content))
    return _encoders[key]


class ChunkEncoder:
    def __init__(self, tokenizer: Tokenizer, memory: int = MEMORY):
        self.tokenizer, self.memory = tokenizer, memory
        self._forget()

    def _forget(self) -> None:
        self.keys, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row as uint32, and each text's offset, the end included."""
        data, offsets = raw(column)
        plain = (data > 32) & (data < 127)
        cut = np.zeros(len(data), bool)
        gap = (data[1:-1] == 32) | (data[1:-1] == 10)
        # a gap after a plain character, or between a non-ASCII one and a plain one
        cut[1:-1] = gap & (plain[:-2] | (plain[2:] & (data[:-2] >= 128)))
        # punctuation after a word; not | and ', which special tokens and contractions hold
        cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        found, lengths = [], np.zeros(len(start), np.int64)
        at = 0
        while at < len(start):
            to = max(at + 1, int(np.searchsorted(end, start[at] + _SEGMENT, "right")))
            ids, lengths[at:to] = self._chunks(data, start[at:to], end[at:to])
            found.append(ids)
            at = to
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return np.concatenate(found) if found else np.zeros(0, np.uint32), ends[np.searchsorted(start, offsets)]

    def _chunks(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes, distinct = pd.factorize(hash_spans(data, start, end, EXACT_BYTES))
        if len(self.keys) + len(distinct) > self.memory:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, distinct), max(0, len(self.keys) - 1))
        known = self.keys[at] == distinct if len(self.keys) else np.zeros(len(distinct), bool)
        if not known.all():
            where = np.empty(len(distinct), np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            where = where[~known]
            self._learn(distinct[~known], [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(start[where], end[where])])
            at = np.searchsorted(self.keys, distinct)
        entry = self.entry[at][codes]
        lengths = self.count[entry]
        ends = np.cumsum(lengths)
        take = np.repeat(self.first[entry] - (ends - lengths), lengths) + np.arange(ends[-1])
        return self.ids[take], lengths

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        coded = [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, coded), np.int64, len(coded))
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in coded for i in x), np.uint32, int(count.sum()))])
        entry = np.arange(len(self.count), len(self.count) + len(keys))
        self.first, self.count = np.concatenate([self.first, first]), np.concatenate([self.count, count])
        keys, entry = np.concatenate([self.keys, keys]), np.concatenate([self.entry, entry])
        order = np.argsort(keys, kind="stable")
        self.keys, self.entry = keys[order], entry[order]


def same_as_whole(content: str, texts: list[str]) -> bool:
    """Whether chunk-wise ids equal those of whole texts, for a tokenizer file's content."""
    ids, ends = encoder(content).encode(pa.array(texts, pa.string()))
    whole = Tokenizer.from_str(content)
    return all(ids[a:b].tolist() == whole.encode(t, add_special_tokens=False).ids for t, a, b in zip(texts, ends, ends[1:]))


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the id ``end`` after each text's ids."""
    return np.insert(ids, offsets[1:], np.uint32(end)), offsets + np.arange(len(offsets))

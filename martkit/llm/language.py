"""Language of whole texts: first the family, then the language within it.

Texts are described by the share of each hashed run of three bytes, letters only and
A-Z in lower case.  One linear support vector machine per family, each against all
others, picks the family; within it, one machine for every two languages casts a vote
and the language with most votes wins.  All machines are linear, so a text's scores
are averages of one number per position, computed for whole Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F, types as T

from martkit.llm.bytetext import LETTERS, LOWER, raw
from martkit.llm.scratch import in_batches, small

#: Languages by family, as ISO 639-1 codes; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("pl", "cs", "sk", "ru", "uk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk"),
    "indic": ("hi", "bn", "mr", "ne", "pa", "gu"),
}
#: About so many labelled texts of each language are learned from.
PER_LANGUAGE = 1000
#: Text that names no language.
UNKNOWN = "und"

_WIDTH = 4096
_TABLES = np.random.default_rng(5).integers(0, _WIDTH, (3, 256), dtype=np.int16)
_PLAIN = np.where(LETTERS, LOWER, 32).astype(np.uint8)


def _positions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the three bytes at every position, and each text's offset; texts end in a space of their own."""
    data, offsets = raw(texts)
    data = _PLAIN[data]
    data = np.insert(data, offsets[1:], 32) if len(texts) else data
    offsets = offsets + np.arange(len(offsets))
    data = np.append(data, np.uint8([32, 32]))
    return _TABLES[0][data[:-2]] ^ _TABLES[1][data[1:-1]] ^ _TABLES[2][data[2:]], offsets


def shares(texts: pa.Array) -> np.ndarray:
    """Share of each hashed byte run in each text, as a matrix."""
    at, offsets = _positions(texts)
    out = np.zeros((len(texts), _WIDTH), np.float32)
    for i in range(len(texts)):
        out[i] = np.bincount(at[offsets[i] : offsets[i + 1]], minlength=_WIDTH)
    return out / np.diff(offsets)[:, None].astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of linear machines, one for each column of ``y`` (1, -1, or 0: not for this machine).

    Squared hinge loss with both sides weighing the same, by accelerated gradient steps.
    """
    share = sum((y == s) / np.maximum(1, (y == s).sum(0)) / 2 for s in (1, -1)).astype(np.float32)
    w = ahead = np.zeros((x.shape[1], y.shape[1]), np.float32)
    rate = 1 / (2 * float(np.square(x).sum(1).max(initial=0)) + penalty)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead)) * (y != 0)
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * slack * y))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


@dataclass
class Model:
    """Machines as columns of ``weights``, the last row being their constant."""

    languages: list[str]
    family: np.ndarray
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language, and the certainty in it."""
        at, offsets = _positions(texts)
        margin = np.zeros((len(texts), self.weights.shape[1]))
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + (1 << 20), "right")) - 1)
            for a in range(offsets[low], offsets[high], 1 << 22):  # a very long text in parts
                b = min(offsets[high], a + (1 << 22))
                edge = np.maximum(offsets[low:high], a) - a
                margin[low:high] += np.add.reduceat(self.weights[at[a:b]], edge, axis=0)
            low = high
        margin = margin / np.diff(offsets)[:, None] + self.weights[-1]
        families = self.family.max() + 1
        chosen = margin[:, :families].argmax(1) if families > 1 else np.zeros(len(texts), int)
        votes = np.where(self.family == chosen[:, None], 0.0, -np.inf)
        sure = np.full((len(texts), len(self.languages)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            m = margin[:, families + k]
            for one, side in ((a, m), (b, -m)):
                votes[:, one] += 1 / (1 + np.exp(-8 * np.clip(side, -9, 9)))
                sure[:, one] = np.minimum(sure[:, one], side)
        best = votes.argmax(1)
        rows = np.arange(len(texts))
        least = sure[rows, best]
        if families > 1:
            least = np.minimum(least, margin[rows, chosen])
        return best, 1 / (1 + np.exp(-4 * np.clip(least, -9, 9)))


def fit(docs: DataFrame, families: dict[str, tuple[str, ...]] = FAMILIES, per_language: int = PER_LANGUAGE) -> Model | None:
    """Learn from ``docs`` (doc_id, text, lang), about ``per_language`` texts of each language; None without any."""
    labelled = docs.where("lang is not null and text is not null")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    rate = F.create_map(*(F.lit(v) for k in languages for v in (k, per_language / counts[k])))
    chosen = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 20)) < rate[F.col("lang")] * (1 << 20)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [x.tobytes() for x in shares(batch["text"]).astype(np.float16)]
        return pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], names=["lang", "shares"])

    got = in_batches(labelled.where(chosen).select("text", "lang"), describe, "lang string, shares binary").toArrow()
    if not len(got):
        return None
    x = np.frombuffer(b"".join(got["shares"].to_pylist()), np.float16).reshape(len(got), _WIDTH).astype(np.float32)
    lang = np.searchsorted(languages, got["lang"].to_pylist())
    names = {code: name for name, codes in families.items() for code in codes}
    known = [names.get(code, code) for code in languages]
    family = np.unique(known, return_inverse=True)[1]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family[a] == family[b]]
    y = [np.where(family[lang] == f, 1, -1) for f in range(family.max() + 1)]
    y += [(lang == a).astype(int) - (lang == b) for a, b in pairs]
    scale = 1 / (np.sqrt(x.mean(0)) + 1e-3)  # rare runs count as well
    x = np.hstack([x * scale, np.ones((len(x), 1), np.float32)])
    w = fit_svm(x, np.stack(y, 1).astype(np.float32))
    w[:-1] *= scale[:, None]
    return Model(languages, family, pairs, w.astype(np.float32))


def _label(model: Model | None, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Language and certainty of each text."""
    lettered = pa.compute.match_substring_regex(texts, r"\p{L}").fill_null(False)
    if not model:
        return pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts))
    best, score = model.predict(texts)
    lang = pa.compute.if_else(lettered, pa.array(model.languages).take(pa.array(best)), UNKNOWN)
    return lang, np.where(lettered.to_numpy(zero_copy_only=False), score, 0.0)


def identify(docs: DataFrame, model: Model | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, with lang_pred and score, the certainty from 0 to 1.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if
    there was nothing to learn from.
    """
    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        lang, score = _label(model, batch["text"])
        return pa.RecordBatch.from_arrays([*(batch[k] for k in keep), lang, pa.array(score)], names=[*keep, "lang_pred", "score"])

    schema = T.StructType([*(docs.schema[k] for k in keep), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return in_batches(docs.select(*dict.fromkeys([*keep, "text"])), label, schema)


#: Certainty below which a text is not kept as one in a known language: the machines then speak against their own choice.
CERTAIN = 0.4


def with_language(docs: DataFrame, model: Model | None, least: float = CERTAIN) -> DataFrame:
    """``docs``, all columns, without the texts that :func:`identify` calls ``und`` or is less certain of than ``least``.

    A text in a language that nothing was learned of may still pass for a known one.
    Without a model, as when no document has a label, every text with a letter stays.
    Only texts travel to Python; the other columns wait on the Spark side.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model:
        return docs.where(lettered)

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        parts = small([pa.RecordBatch.from_arrays([texts], names=["text"])])
        return pa.concat_arrays([pa.array(model.predict(part["text"])[1] >= least) for part in parts] or [pa.array([], pa.bool_())])

    return docs.where(lettered).where(known("text"))

"""Toxicity of whole texts by weak supervision.

Voters are lexicons of words and patterns of word beginnings.  They are drawn from a
labelled sample: terms that toxic documents have far more often than clean ones, dealt
out to many voters by kind.  A generative label model then estimates, over labelled
and unlabelled documents together, how often each voter speaks for toxic and for clean
documents and how voters depend on each other, and gives every document a
probability of being toxic.  A linear classifier over all terms learns from these
probabilities and scores the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from martkit.llm.bytetext import FOLDED_BYTES, LETTERS, hash_spans, words
from martkit.llm.scratch import in_batches

#: About so many documents labelled toxic, labelled clean and without label are learned from.
SAMPLE = (6000, 8000, 4000)
#: Bytes at the beginning of a word that make a pattern; 0: the whole word.
KINDS = (0, 4, 5, 6, 7)
#: Voters of each kind.
SHARDS = 6
#: Documents that must have a term before a voter or the classifier uses it.
SUPPORT = 3
#: How many times more often toxic documents must have a voter's term.
CONTRAST = 12


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of each text, with its index; the low bits say the kind."""
    found = words(texts, kind=LETTERS)
    text, size = found.text_index(), found.end - found.start
    value, owner = [], []
    for k, length in enumerate(KINDS):
        use = size > length
        start, end = found.start[use], found.end[use]
        own = found.hash if not length else hash_spans(found.data, start, start + length, FOLDED_BYTES)
        value.append((own & np.uint64(0xFFFFFFFFFFFFFFF8)) | np.uint64(k))
        owner.append(text[use])
    return np.concatenate(value), np.concatenate(owner)


def label_model(votes: np.ndarray, known: np.ndarray, steps: int = 20) -> np.ndarray:
    """Probability that each document is toxic, from its votes (documents by voters, 0 or 1).

    ``known`` is 1, 0 or -1 for documents labelled toxic, clean or not at all; known
    ones start the estimate.  A voter that does not speak says nothing by itself, but
    silence of all of them counts as one more vote.  Per class the model has each
    voter's rate of speaking;
    the correlations that remain between voters within the classes say how much of a
    voter's evidence others have given already, and its weight is divided by that.
    """
    toxic = np.where(known >= 0, known, votes.any(1)).astype(float)
    votes = np.hstack([votes, ~votes.any(1, keepdims=True)])
    share = float(toxic[known >= 0].mean()) if (known >= 0).any() else 0.5
    share = min(max(share, 0.01), 0.99)
    for _ in range(steps):
        rate = [np.clip((w @ votes + 0.01) / (w.sum() + 1), 1e-4, 1 - 1e-4) for w in (toxic, 1 - toxic)]
        rest = votes - np.outer(toxic, rate[0]) - np.outer(1 - toxic, rate[1])
        spread = np.sqrt(np.square(rest).mean(0)) + 1e-6
        together = np.clip(rest.T @ rest / len(votes) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, together.sum(0))
        odds = np.log(share / (1 - share)) + votes @ (weight * np.log(rate[0] / rate[1]))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - toxic).max() < 1e-4:
            break
        toxic = new
    return toxic


@dataclass
class Model:
    """Linear classifier: sorted term hashes with weights, and a constant."""

    term: np.ndarray
    weight: np.ndarray
    constant: float

    def __post_init__(self):
        self.coarse = np.zeros(1 << 22, bool)
        self.coarse[self.term >> np.uint64(42)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Texts and the model's terms that they have, each once."""
        value, owner = terms(texts)
        use = self.coarse[value >> np.uint64(42)]
        value, owner = value[use], owner[use]
        at = np.minimum(np.searchsorted(self.term, value), max(0, len(self.term) - 1))
        hit = self.term[at] == value if len(self.term) else np.zeros(0, bool)
        pairs = np.unique(owner[hit] * (len(self.term) + 1) + at[hit])
        return pairs // (len(self.term) + 1), pairs % (len(self.term) + 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        owner, at = self.find(texts)
        return 1 / (1 + np.exp(-np.clip(self.constant + np.bincount(owner, self.weight[at], len(texts)), -30, 30)))


def _fit_linear(owner: np.ndarray, at: np.ndarray, n_terms: int, target: np.ndarray, penalty: float = 0.002, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as targets, by accelerated gradient steps."""
    w = ahead = np.zeros(n_terms + 1)
    n = len(target)
    rate = 4 / (1 + np.bincount(owner, minlength=n).max(initial=0))
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(ahead[-1] + np.bincount(owner, ahead[at], n), -30, 30)))
        gap = (p - target) / n
        slope = np.append(np.bincount(at, gap[owner], n_terms), gap.sum())
        slope[:-1] += penalty / 100 * ahead[:-1]
        new = ahead - rate * slope
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, sample: tuple[int, int, int] = SAMPLE) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), on samples of about the given sizes.

    Without a toxic text to learn from, the model takes every text for clean.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    nothing = Model(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    if not counts.get(1):
        return nothing
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    rate = F.when(F.col("toxic") == 1, sample[0] / counts[1]).otherwise(sample[1] / max(1, counts.get(0, 0)))
    chosen = labels.where(draw < rate).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = max(1, docs.count())
    other = (draw < sample[2] / total).alias("other")

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, owner = terms(batch["text"])
        order = np.lexsort((value, owner))
        value, owner = value[order], owner[order]
        keep = np.ones(len(value), bool)
        keep[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        ends = np.searchsorted(owner[keep], np.arange(batch.num_rows + 1))
        own = value[keep]
        return pa.RecordBatch.from_arrays([batch["toxic"], pa.array([own[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["toxic", "terms"])

    # the sample is small by its parameters, so it can go to every task
    rows = docs.where("text is not null").select("doc_id", "text", other).join(F.broadcast(chosen), "doc_id", "left").where("toxic is not null or other")
    got = in_batches(rows.select("text", F.coalesce("toxic", F.lit(-1)).alias("toxic")), describe, "toxic int, terms binary").toArrow()
    known, held, seen = [], [], set()
    for label, own in zip(got["toxic"].to_pylist(), got["terms"].to_pylist()):
        own = np.frombuffer(own, np.uint64)
        copy = own[:3].tobytes()  # copies and near copies mostly share their smallest hashes
        if copy not in seen:
            seen.add(copy)
            known.append(label)
            held.append(own)
    if 1 not in known:
        return nothing
    known = np.array(known)
    sizes = np.array([len(x) for x in held])
    term, at = np.unique(np.concatenate(held), return_inverse=True)
    owner = np.repeat(np.arange(len(held)), sizes)
    n = [int((known == y).sum()) for y in (0, 1)]
    clean, toxic = (np.bincount(at[known[owner] == y], minlength=len(term)) for y in (0, 1))
    contrast = (toxic + 0.1) / (n[1] + 1) / ((clean + 0.1) / (n[0] + 1))
    pick = np.flatnonzero((toxic >= SUPPORT) & (contrast >= CONTRAST))
    place = np.full(len(term), -1)
    place[pick] = np.arange(len(pick))
    use = place[at] >= 0
    owner, at = owner[use], place[at[use]]
    voter = (term[pick] & np.uint64(7)).astype(np.int64) * SHARDS + (term[pick] >> np.uint64(20)).astype(np.int64) % SHARDS
    votes = np.zeros((len(held), len(KINDS) * SHARDS))
    votes[owner, voter[at]] = 1
    weight, constant = _fit_linear(owner, at, len(pick), label_model(votes, known))
    return Model(term[pick], weight, constant)


def score_toxicity(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, with toxicity, from 0 to 1.

    A NULL or empty text gets the score of a text without any known term.
    """
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(batch[k] for k in keep), pa.array(model.score(batch["text"]))], names=[*keep, "toxicity"])

    schema = T.StructType([*(docs.schema[k] for k in keep), T.StructField("toxicity", T.DoubleType())])
    return in_batches(docs.select(*dict.fromkeys([*keep, "text"])), score, schema)

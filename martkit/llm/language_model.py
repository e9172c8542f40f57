"""Log-likelihood of whole documents under a recurrent language model learned from a corpus.

Words are counted over all training documents.  The most frequent ones are known to
every task; of these, the first thousand have a softmax in the network and the others
form classes of similar frequency.  All remaining words are one more class.  A word
of a class without softmax has its share of the class by count, so every word of any
text has a probability, and no vocabulary that grows with the corpus has to fit
anywhere: counts of rare words meet the documents in a join.

The network learns in rounds.  In each, every partition trains on its share of the
documents from the same weights, and the results are averaged.  The rounds share the
corpus between them, so that every document is learned from once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martkit.llm.bytetext import words
from martkit.llm.recurrent import CLASS_WORDS, Network
from martkit.llm.scratch import in_batches, saved, small

#: Classes with a softmax, other classes of frequent words, and words known to every task.
FULL_CLASSES, BANDS, FREQUENT = 32, 7, 1 << 16
#: Training rounds; each reads another part of the documents.
ROUNDS = 16
#: Hash that stands for the end of a document.
END = np.uint64(0x0DDC0FFEE0DDF00D)


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by END, and the offsets."""
    found = words(texts)
    return np.insert(found.hash, found.of[1:], END), found.of + np.arange(len(found.of))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) over the texts of ``docs``: hashes of words, and END once per text."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        word, n = np.unique(_with_ends(batch["text"])[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "count"])

    return in_batches(docs.select("text"), count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """Frequent words by hash, with count and network number, and totals over all words."""

    word: np.ndarray
    count: np.ndarray
    number: np.ndarray
    share: np.ndarray
    tokens: int
    distinct: int
    rest: int

    @staticmethod
    def of(counts: DataFrame) -> Vocabulary:
        tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        top = counts.where(F.col("word") != int(END.view(np.int64))).orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas()
        ends = counts.where(F.col("word") == int(END.view(np.int64))).first()
        word = np.concatenate([[END], top["word"].to_numpy(np.int64).view(np.uint64)])
        count = np.concatenate([[ends[1] if ends else 0], top["count"].to_numpy(np.int64)])
        full = FULL_CLASSES * CLASS_WORDS
        number = np.arange(len(word))
        later = np.maximum(number[full:] - full, 0)
        number[full:] = full + later * BANDS // max(1, len(later))
        of_class = np.bincount(number, count, full + BANDS + 1)
        share = np.where(number < full, 0.0, np.log10(np.maximum(count, 1) / np.maximum(of_class[number], 1)))
        order = np.argsort(word)
        return Vocabulary(word[order], count[order], number[order], share[order], int(tokens), int(distinct), full + BANDS)

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word here, and whether it has one."""
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return at, self.word[at] == word

    def numbers(self, word: np.ndarray) -> np.ndarray:
        at, known = self.find(word)
        return np.where(known, self.number[at], self.rest)

    def class_counts(self) -> np.ndarray:
        out = np.bincount(self.number, self.count, self.rest + 1)
        out[self.rest] = self.tokens - self.count.sum()
        return out


def _new_network() -> Network:
    return Network(FULL_CLASSES, BANDS + 1)


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> bytes:
    """Weights of a network after one pass over ``docs`` (doc_id, text), in as many parts as ``rounds``."""
    network = _new_network()
    network.start_from(vocabulary.class_counts())
    weights = network.packed()
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0
        for batch in batches:
            for own, tokens in zip(batch["weights"].to_pylist(), batch["tokens"].to_pylist()):
                total, n = total + np.frombuffer(own, np.float32).astype(np.float64) * tokens, n + tokens
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([(total / n).astype(np.float32).tobytes()]), pa.array([n])], names=["weights", "tokens"])

    for k in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            own, n = _new_network(), 0
            own.unpack(weights)
            for batch in batches:
                number = np.concatenate([known.value.numbers(_with_ends(part["text"])[0]) for part in small([batch])])
                own.train(number)
                n += len(number)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([own.packed()]), pa.array([n])], names=["weights", "tokens"])

        turn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == k).select("text")
        trained = turn.mapInArrow(learn, "weights binary, tokens long").repartition(16).mapInArrow(average, "weights binary, tokens long")
        rows = [pa.RecordBatch.from_pydict(x) for x in [trained.toArrow().to_pydict()] if x["tokens"]]
        for batch in average(iter(rows)):
            weights = batch["weights"][0].as_py()
    return weights


def log_likelihood(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text, held_out) with a model of the texts of ``learn_from`` (doc_id, text).

    Words end at white space, A-Z count as lower case, and each document ends with a
    token of its own; a NULL text is empty.  Columns: doc_id, held_out, n_tokens,
    n_known (tokens that the training texts have), train_tokens, base_score (log10
    probability by add-one word counts) and score (log10 probability by the network).
    Rows that share a doc_id are scored each.  Without training texts no word is known.
    """
    spark = docs.sparkSession
    counts = saved(count_words(learn_from), "word-counts")
    vocabulary = Vocabulary.of(counts)
    weights = train(learn_from, vocabulary)
    known = spark.sparkContext.broadcast(vocabulary)
    scale = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    rest_scale = float(np.log10(vocabulary.tokens - vocabulary.count.sum() + vocabulary.distinct - len(vocabulary.word) + 2))

    def describe(texts: pa.Array, v: Vocabulary) -> tuple[np.ndarray, ...]:
        """Word numbers; per text: words, known words, sums of log10 count + 1 and of log10 share, rare words; and these."""
        word, ends = _with_ends(texts)
        at, found = v.find(word)
        text, n = np.repeat(np.arange(len(texts)), np.diff(ends)), len(texts)
        sums = (np.bincount(text, np.where(found, x[at], 0.0), n) for x in (np.log10(v.count + 1.0), v.share))
        has = np.bincount(text, found & (v.count[at] > 0), n).astype(np.int64)
        return np.where(found, v.number[at], v.rest).astype(np.int32), np.diff(ends), has, *sums, np.bincount(text, ~found, n).astype(np.int64), word[~found].view(np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        network, row = _new_network(), TaskContext.get().partitionId() << 40
        network.unpack(weights)
        for batch in batches:
            # words part by part, but the network runs over many documents at once
            parts = [describe(part["text"], known.value) for part in small([batch])]
            number, size, has, base, share, n_rare, rare = (np.concatenate(x) for x in zip(*parts))
            chance = network.score(number, np.concatenate([[0], np.cumsum(size)])) / np.log(10) + share
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)), pa.array(rare))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(size))), batch["doc_id"].cast(pa.int64()), batch["held_out"], *map(pa.array, (size, has, base, chance)), rare],
                names=["row", "doc_id", "held_out", "n_tokens", "has", "base", "chance", "rare"])
            row += len(size)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, has long, base double, chance double, rare array<long>"
    scored = saved(docs.select("doc_id", "text", "held_out").mapInArrow(score, schema), "document-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_base"), F.count("count").alias("rare_has"), F.count("*").alias("n_rare"))
    of_rare = F.coalesce("rare_base", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("has") + F.coalesce("rare_has", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + of_rare - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("chance") + of_rare - F.coalesce("n_rare", F.lit(0)) * rest_scale).alias("score"))

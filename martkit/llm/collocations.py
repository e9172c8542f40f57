"""Mining of phrases whose words stand together more often than their parts would suggest.

Phrases are counted by prefix-free parsing.  Each text is cut into chunks wherever a word
triggers a cut by its own content, so the same passage gives the same chunks wherever it
stands, and each chunk runs on over the first words of the next, so that no phrase is lost at
a cut.  The distinct chunks with their frequencies are a dictionary of the corpus.  Phrases
are then counted once in each distinct chunk, weighted by its frequency; a phrase belongs to
the chunk in which it begins before the overlap.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from martkit.llm.scratch import saved, small
from martkit.operators.joins import sized_broadcast

#: One word in so many triggers a cut.
PERIOD = 16
#: Distinct phrases that a task counts before it hands them on.
HELD = 1 << 20
_BREAKS = re.compile(rb"[.,;:!?\n-\r]+")


def chunks(text: bytes, longest: int) -> Iterator[tuple[bytes, int]]:
    """Chunks of a text, each with the number of its words before the overlap.

    A-Z become lower case.  Punctuation and line breaks end a piece, and no chunk crosses
    them; within a piece, words are parted by spaces and tabs.
    """
    for piece in _BREAKS.split(text.lower()):
        words = piece.split()
        first = 0
        for at in range(1, len(words)):
            if crc32(words[at]) % PERIOD == 0:
                yield b" ".join(words[first : at + longest - 1]), at - first
                first = at
        if words:
            yield b" ".join(words[first:]), len(words) - first


def _parse(docs: DataFrame, longest: int) -> DataFrame:
    """The dictionary: each distinct chunk of a team with its own words and its frequency."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found: Counter = Counter()
            for team, text in zip(batch["team"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                found.update((team, *chunk) for chunk in chunks(text or b"", longest))
            if found:
                team, chunk, own = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(team), pa.array(chunk, pa.binary()).cast(pa.string()), pa.array(own, pa.int32()), pa.array(found.values(), pa.int64())], names=["team", "chunk", "own", "times"])

    return docs.mapInArrow(parse, "team string, chunk string, own int, times long").groupBy("team", "chunk", "own").agg(F.sum("times").alias("times"))


def _seed(team: str) -> int:
    """What the checksums of a team's phrases start from."""
    return crc32(team.encode() + b" ")


def _bitmap(phrases: DataFrame) -> bytes:
    """2**27 bits, whatever the number of phrases; each phrase sets the bit that its checksum names.

    Where phrases share bits, some are taken for known that are not; their counts then decide.
    """
    bit = F.shiftright(F.crc32(F.concat_ws(" ", "team", "phrase").cast("binary")), 5) + 1  # Spark counts bits from 1
    parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = bytearray(1 << 24)
    for part, found in parts.collect():  # at most 4096 rows of 4 kB
        bits[(part - 1) * len(found) : part * len(found)] = found
    return bytes(bits)


def _count_size(dictionary: DataFrame, size: int, known: bytes | None) -> DataFrame:
    """Occurrences of every phrase of ``size`` words whose two parts of one word less are ``known``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict = defaultdict(lambda: defaultdict(int))
        for batch in batches:
            for team, chunk, own, times in zip(batch["team"].to_pylist(), batch["chunk"].cast(pa.binary()).to_pylist(), batch["own"].to_pylist(), batch["times"].to_pylist()):
                words, counts = chunk.split(b" "), found[team]
                if known is None:
                    for word in words[:own]:
                        counts[word] += times
                    continue
                begins = min(own, len(words) - size + 1)
                parts = words if size == 2 else [b" ".join(words[first : first + size - 1]) for first in range(begins + 1)]
                seed, before = _seed(team), 0
                for last, part in enumerate(parts[: begins + 1], size - 1):
                    bit = crc32(part, seed) >> 5
                    now = known[bit >> 3] >> (bit & 7) & 1
                    if now and before:
                        counts[b" ".join(words[last - size : last])] += times
                    before = now
            if sum(map(len, found.values())) > HELD:
                yield from tables(found)
                found.clear()
        yield from tables(found)

    def tables(found: dict) -> Iterator[pa.RecordBatch]:
        for team, counts in found.items():
            if counts:
                yield pa.RecordBatch.from_arrays([pa.array([team] * len(counts)), pa.array(counts, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], names=["team", "phrase", "times"])

    return dictionary.mapInArrow(count, "team string, phrase string, times long").groupBy("team", "phrase").agg(F.sum("times").alias("times"))


def count_phrases(docs: DataFrame, longest: int, least: int = 1) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in the texts of a team.

    ``docs`` has the columns team and text.  Returned: team, phrase, size (its words) and
    times.  A row of size 0 and an empty phrase has the number of all words of the team.

    Phrases are counted size by size, because a phrase can only be frequent if its parts are.
    """
    dictionary = saved(_parse(docs, longest), "chunks")
    found = dictionary.groupBy("team").agg(F.sum(F.col("own") * F.col("times")).alias("times")).select("team", F.lit("").alias("phrase"), F.lit(0).alias("size"), "times")
    known = None
    for size in range(1, longest + 1):
        counted = saved(_count_size(dictionary, size, known).where(F.col("times") >= least), "phrases")
        found = found.unionByName(counted.withColumn("size", F.lit(size)))
        known = _bitmap(counted) if size < longest else None
    return found


def _words(words: Column, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times, with their scores.

    ``docs`` has the columns team and text; teams are counted apart.  Cutting a phrase that
    occurs a times into two parts that occur l and r times scores a million times a * a /
    (l * r), rounded down; the cut with the lowest score counts, the first of equals.  A
    phrase is left out if a longer one contains it and occurs at least ``inside`` % as often.
    Columns: team, phrase, a, l, r, n (all words of the team), score.

    NULL and empty texts have no phrases; a NULL team is left out.  Numbers are exact up to
    10**15 occurrences.
    """
    counts = saved(count_phrases(docs.where("team IS NOT NULL").select("team", "text"), longest, least), "counts")
    part = counts.where("size > 0").select("team", "phrase", "times")
    found = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    cuts = found.select("team", "phrase", "size", F.col("times").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("team", "phrase", "a", "cut", _words(F.col("words"), 1, F.col("cut")).alias("head"), _words(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"))
    cuts = cuts.join(part.toDF("team", "head", "l"), ["team", "head"]).join(part.toDF("team", "tail", "r"), ["team", "tail"])
    exact = {name: f"cast({name} AS decimal(16, 0))" for name in ("a", "l", "r")}
    cuts = cuts.withColumn("score", F.expr(f"(1000000 * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})"))
    best = cuts.groupBy("team", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    longer = found.where("size > 2").select("team", "times", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("short"))
    longer = longer.select("team", "times", "words", "short", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("short") + 1)).alias("first"))
    longer = longer.groupBy("team", _words(F.col("words"), F.col("first"), F.col("short")).alias("phrase")).agg(F.max("times").alias("longer"))
    best = best.join(longer, ["team", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    words = sized_broadcast(counts.where("size = 0").select("team", F.col("times").alias("n")))
    return best.join(words, "team").select("team", "phrase", "a", "best.l", "best.r", "n", "best.score")


def top_collocations(docs: DataFrame, top: int, **options: int) -> DataFrame:
    """The ``top`` collocations of each team by score, then by frequency, then by text; rank counts from 1."""
    order = Window.partitionBy("team").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return collocations(docs, **options).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

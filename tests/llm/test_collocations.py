"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martkit.llm.collocations import chunks, count_phrases, top_collocations


def _pieces(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall("[^ \t]+", piece) for piece in re.split("[.,;:!?\n-\r]", text)]


def _counts(rows, longest):
    found = {}
    for team, text in rows:
        counts = found.setdefault(team, Counter())
        for words in _pieces(text):
            counts.update(tuple(words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    return found


def _expected(rows, longest, least, inside, top):
    for team, counts in _counts(rows, longest).items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in phrases.items():
            text = f" {' '.join(phrase)} "
            if any(len(other) > len(phrase) and text in f" {' '.join(other)} " and 100 * b >= inside * a for other, b in phrases.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, text[1:-1].encode(), l, r))
        n = sum(a for p, a in counts.items() if len(p) == 1)
        for rank, (score, a, text, l, r) in enumerate(sorted(scored)[:top], 1):
            yield team, text.decode(), -a, l, r, n, -score, rank


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = ["New", "york", "a", "b", "École", " x", "ß", "the", "of", "c d", "new", "İ"]
    texts = ["".join(rnd.choice(words) + rnd.choice([" "] * 8 + ["\t ", ", ", ".", "\n", "\x0b"]) for _ in range(rnd.randint(0, 80))) for _ in range(60)]
    long = "word " * 30_000 + " ".join(f"w{i % 977}" for i in range(30_000))
    return [(rnd.choice("xy"), text) for text in texts] + [("x", None), ("y", ""), ("z", " .,\n"), ("copies", texts[0]), ("copies", long), ("copies", long), ("one", "alone")]


def test_counts_and_scores_equal_plain_counting(spark, rows):
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "team string, text string, times int, phrase int")
    found = count_phrases(docs, 4)
    want = {(team, " ".join(p), len(p), n) for team, counts in _counts(rows, 4).items() for p, n in counts.items()}
    assert {tuple(r) for r in found.where("size > 0").collect()} == want
    for options in ({"longest": 3, "least": 3, "inside": 50}, {"longest": 4, "least": 2, "inside": 90}):
        assert sorted(map(tuple, top_collocations(docs, 20, **options).collect())) == sorted(_expected(rows, top=20, **options))


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([(None, "a b a b"), ("x", None)], "team string, text string")
    assert top_collocations(docs, 5, least=1).collect() == []
    assert top_collocations(docs.where("false"), 5).collect() == []


def test_same_passage_gives_the_same_chunks():
    rnd = random.Random(4)
    passage = " ".join(f"w{rnd.randrange(1000)}" for _ in range(400))
    inner = [set(chunks(f"{before} {passage} {after}".encode(), 3)) for before, after in (("a b c", "d"), ("other words", "e f g"))]
    assert len(inner[0] & inner[1]) >= len(inner[0]) - 3 > 10

"""Models without labels or texts to learn from, and filters that must then keep what they cannot judge."""

from __future__ import annotations

import random

from martkit.llm import language, toxicity

DOCS = "doc_id long, text string, lang string, known string"


def test_toxicity_without_texts_takes_all_for_clean(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, None, "en", None)], DOCS)
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, toxic int")
    for learn in (docs, docs.where("false")):
        model = toxicity.fit(learn, labels)
        assert [r.toxicity < 0.01 for r in toxicity.score_toxicity(docs, model, ["doc_id"]).collect()] == [True, True]
        assert toxicity.score_toxicity(docs.where("false"), model, ["doc_id"]).collect() == []


def test_language_filter_keeps_an_unlabelled_corpus(spark):
    docs = spark.createDataFrame([(1, "Hello there", None, "a"), (2, "123 ?!", None, "b"), (3, None, None, "c"), (4, "Ночь", None, None)], DOCS)
    kept = language.with_language(docs, language.fit(docs))
    assert kept.schema == docs.schema
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "Hello there", None, "a"), (4, "Ночь", None, None)]


def test_language_filter_follows_the_prediction(spark):
    """Two languages made up from syllables, texts that mix them, and one in a script that neither uses."""
    rnd = random.Random(6)
    kinds = {"en": ["the", "th", "ing"], "de": ["der", "sch", "ung"]}
    kinds["mixed"] = kinds["en"] + kinds["de"]
    rows = [(i, " ".join("".join(rnd.choice(kinds[k]) for _ in range(3)) for _ in range(30)), k, "x") for i, k in enumerate(["en", "de", "mixed"] * 100)]
    docs = spark.createDataFrame(rows + [(1000, "日本語の文章です。" * 20, None, "y"), (1001, "...", "en", "y")], DOCS)
    model = language.fit(docs.where("lang IN ('en', 'de')"))
    score = {r.doc_id: r.score for r in language.identify(docs, model, ["doc_id"]).collect()}
    for least in (language.CERTAIN, 0.9):
        kept = {r.doc_id for r in language.with_language(docs, model, least).collect()}
        assert kept == {i for i, s in score.items() if s >= least and i != 1001}
        assert kept >= {i for i, _, lang, _ in rows if lang != "mixed"}
    assert len(kept) < 300
    assert language.with_language(docs.where("false"), model).collect() == []

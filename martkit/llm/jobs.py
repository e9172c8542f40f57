"""Jobs that apply the operators of this package to whole tables.

Each takes a session and the folder of the tables, and returns a DataFrame.
``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martkit.llm import collocations, decontaminate, language, language_model, line_dedup, merkle, metric_search, ngram_join, packing, secret_scan, token_files, toxicity
from martkit.llm.scratch import fold, held_out, scratch_path
from martkit.llm.tokens import read_tokenizer

#: Toxicity from which a document counts as toxic.
TOXIC_FROM = 0.7


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    docs, learn = _table(spark, sf_dir, "documents"), fold("doc_id", 3) != 1
    model = toxicity.fit(docs.where(learn), _table(spark, sf_dir, "labels").where(learn))
    scored = toxicity.score_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"), 2048)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for one vector in a hundred."""
    vectors = metric_search.scaled(_table(spark, sf_dir, "embeddings"))
    return metric_search.top_products(vectors, vectors.where("vec_id % 100 = 0"), 10)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out third."""
    docs = _table(spark, sf_dir, "documents")
    found = language.identify(docs, language.fit(docs.where(fold("doc_id", 3) != 1)), ["doc_id"])
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and list the documents as read back from them."""
    folder = scratch_path(spark, "token-store")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-likelihood of every document under models of those outside the held-out seventh."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    return language_model.log_likelihood(docs, docs.where("not held_out"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that the corpus has elsewhere."""
    return line_dedup.without_repeated_lines(_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of every document under links of at least 85 % common four-word shingles."""
    return ngram_join.similar_documents(_table(spark, sf_dir, "documents"), 4, 0.85)


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, and where."""
    return decontaminate.benchmark_overlaps(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle proof of every document, and the root that results if one document in seven had another n_chars."""
    docs = _table(spark, sf_dir, "documents")
    other = F.when(fold("doc_id", 7) == 0, merkle.digest_of("doc_id", "source", "lang", F.col("n_chars") + 1, "text"))
    leaves = docs.select(F.col("lang").alias("team"), F.col("doc_id").alias("key"), merkle.digest_of("doc_id", "source", "lang", "n_chars", "text").alias("leaf"), other.alias("replaced"))
    return merkle.manifest(leaves).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: how many of the three most common kinds, and where all of them stand."""
    common = ("assign", "access", "hex")
    found = secret_scan.find_secrets(_table(spark, sf_dir, "documents"), ["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in common],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def language_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    docs = _table(spark, sf_dir, "documents").select(F.coalesce("lang", F.lit("und")).alias("team"), "text")
    return collocations.top_collocations(docs, 2000, longest=3, least=10, inside=50).select(F.col("team").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")

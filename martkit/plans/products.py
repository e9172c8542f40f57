"""The food-product document collection: finds, counts and document changes.

Each exported row is one document; a NULL field is an absent field.  Matching is
exact, case-sensitive and on whole strings, so comma lists are never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martkit.operators.changes import delete_where, upsert_rows
from martkit.operators.dedupe import keep_one_per_key
from martkit.operators.history import version_history
from martkit.sources.catalog import publish_snapshot, read_written, write_table
from martkit.sources.tables import FOOD_PRODUCTS, Sources

COLLECTION = "products"
PRODUCT_COLUMNS = [f.split()[0] for f in FOOD_PRODUCTS.split(", ")]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root)["food_products"]


def latest_per_id(docs: DataFrame) -> DataFrame:
    """One current document per _id: the greatest last_modified_t wins, NULL ranks lowest.

    Ties keep the greatest remaining fields, so the choice is repeatable.
    """
    t = F.col("last_modified_t")
    return keep_one_per_key(docs, ["_id"], prefer=[t.isNotNull(), t])


def products_in_category_list(spark: SparkSession, root: str,
                              categories: str = "Snacks, Sweet snacks, Confectioneries, Candies, Chews") -> DataFrame:
    return documents(spark, root).where(F.col("categories") == categories).select("_id", "product_name")


def products_modified_since(spark: SparkSession, root: str, since: int = 1601856000) -> DataFrame:
    return (documents(spark, root).where(F.col("last_modified_t") >= since)
            .select("_id", "code", "product_name"))


def count_plastic_packaging(spark: SparkSession, root: str, packaging: str = "Plastic") -> DataFrame:
    return documents(spark, root).agg(F.count_if(F.col("packaging") == packaging).alias("matches"))


def products_by_place_and_store(spark: SparkSession, root: str, place: str = "Austin, TX",
                                store: str = "Whole Foods") -> DataFrame:
    docs = documents(spark, root)
    return (docs.where((F.col("manufacturing_places") == place) & (F.col("stores") == store))
            .select("_id", "code", "creator", "product_name", "brands"))


def brand_products_with_name(spark: SparkSession, root: str, brand: str = "Pellan") -> DataFrame:
    docs = documents(spark, root)
    return (docs.where((F.col("brands") == brand) & F.col("product_name").isNotNull())
            .select("_id", "creator", "product_name", "brands")
            .orderBy("product_name", "_id", "creator"))


#: Brands of the first-five listing, compared case-sensitively as whole strings.
LISTED_BRANDS = ["oskar's", "corvo", "Corvo", "tindra", "vimba"]


def brands_in_list_first_five(spark: SparkSession, root: str, brands: Sequence[str] = tuple(LISTED_BRANDS),
                              k: int = 5) -> DataFrame:
    docs = documents(spark, root)
    return (docs.where(F.col("brands").isin(list(brands)))
            .select("_id", "product_name", "brands")
            .orderBy(F.asc_nulls_first("product_name"), "_id", "brands").limit(k))


def product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents, distinct ids and current documents in one pass over the export."""
    docs = documents(spark, root)
    per_id = docs.groupBy("_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.sum("n").cast("bigint").alias("documents"),
                      F.count(F.lit(1)).alias("distinct_ids"),
                      F.count(F.lit(1)).alias("current_documents")).select(
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        "distinct_ids", "current_documents")


#: The sparse document added and removed again; ids and codes are text with leading zeros.
SPARSE_DOCUMENT = {"_id": "00649327", "code": "791672859287", "brands": "Corvo",
                   "product_name": "chocolate", "creator": "test-user"}

STAGE_SCHEMA = StructType([StructField("stage", StringType()), StructField("documents", LongType()),
                           StructField("matches", LongType())])


def product_insert_remove(spark: SparkSession, root: str, document: dict | None = None) -> DataFrame:
    """Insert a sparse document into the current collection, then remove it by id.

    Each stage is published as a new snapshot of ``products.collection``, and its
    counts are read back from the published snapshot.
    """
    document = document or SPARSE_DOCUMENT
    current = latest_per_id(documents(spark, root))
    doc = spark.createDataFrame([tuple(document.get(c) for c in PRODUCT_COLUMNS)], FOOD_PRODUCTS)
    inserted = upsert_rows(current, doc, ["_id"])
    rows = []
    publish_snapshot(spark, {"collection": inserted}, COLLECTION)
    rows.append(("after_insert", _stage_counts(read_written(spark, COLLECTION, "collection"), document["_id"])))
    removed = delete_where(read_written(spark, COLLECTION, "collection"), F.col("_id") == document["_id"])
    publish_snapshot(spark, {"collection": removed}, COLLECTION)
    rows.append(("after_remove", _stage_counts(read_written(spark, COLLECTION, "collection"), document["_id"])))
    return spark.createDataFrame([(s, n, m) for s, (n, m) in rows], STAGE_SCHEMA)


def _stage_counts(collection: DataFrame, doc_id: str) -> tuple[int, int]:
    got = collection.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_id") == doc_id).alias("m")).first()
    return int(got["n"]), int(got["m"])


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each product with the time span in which it was valid, written to ``products.history``.

    :func:`martkit.operators.history.valid_at` looks up past states in it.
    """
    write_table(version_history(documents(spark, root), "_id", "last_modified_t"), COLLECTION, "history")
    return read_written(spark, COLLECTION, "history")

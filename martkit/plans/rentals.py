"""Queries over a film-rental database: filters, joins of every kind and row changes.

Every function takes the database as a mapping of table name to DataFrame, so
it runs the same over catalog tables, files or frames built in a test.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martkit.operators.changes import delete_where, insert_rows, update_where
from martkit.sources.catalog import publish_snapshot, read_written

Tables = Mapping[str, DataFrame]
NAMESPACE = "rentals"


def actors_by_ids(db: Tables, ids: Sequence[int] = (2, 150, 180)) -> DataFrame:
    return db["actor"].where(F.col("actor_id").isin(list(ids))).orderBy(F.desc("actor_id"))


def categories_by_id_or_name(db: Tables, ids: Sequence[int] = (1, 3), name: str = "ASIA") -> DataFrame:
    category = db["category"]
    return (category.where(F.col("category_id").isin(list(ids)) | (F.col("name") == name))
            .select("category_id", "name"))


def addresses_without_line2(db: Tables) -> DataFrame:
    return db["address"].where(F.col("address2").isNull())


def cities_of_country(db: Tables, country: str = "NATION_3") -> DataFrame:
    city, nation = db["city"], db["country"].where(F.col("country") == country)
    return city.join(nation, "country_id").select("city", "country").orderBy(F.asc_nulls_last("city"))


def store_customers(db: Tables, above: int = 500) -> DataFrame:
    customer = db["customer"].where(F.col("customer_id") > above)
    joined = db["store"].join(customer, "store_id")
    return (joined.select("store_id", "manager_staff_id", "address_id", "customer_id", "first_name", "last_name")
            .orderBy(F.desc("customer_id")))


def store_inventory_rentals(db: Tables, store: int = 2) -> DataFrame:
    """Every item of the store with each of its rentals; items never rented keep one row."""
    items = db["inventory"].where(F.col("store_id") == store)
    rentals = db["rental"].select(F.col("inventory_id").alias("rental_inventory_id"), "staff_id")
    joined = items.join(rentals, items["inventory_id"] == rentals["rental_inventory_id"], "left")
    return (joined.select("inventory_id", "store_id", "rental_inventory_id", "staff_id")
            .orderBy(F.asc_nulls_last("staff_id"), "inventory_id"))


def film_cast_keep_links(db: Tables, film: int = 3) -> DataFrame:
    """Cast links of one film with their actor, keeping links whose actor is missing."""
    links = db["film_actor"].where(F.col("film_id") == film).select(
        F.col("actor_id").alias("link_actor_id"), "film_id")
    actor = db["actor"]
    joined = actor.join(links, actor["actor_id"] == links["link_actor_id"], "right")
    return joined.select("actor_id", "first_name", "last_name", "last_update", "link_actor_id", "film_id")


def category_film_links(db: Tables, below: int = 10) -> DataFrame:
    """Full outer join of categories and links, then ``film_id < below``.

    The filter rejects NULL film ids, so the optimizer turns the full join into
    a left join from the links.
    """
    links = db["film_category"].select("film_id", F.col("category_id").alias("link_category_id"))
    category = db["category"]
    joined = category.join(links, category["category_id"] == links["link_category_id"], "full")
    return (joined.where(F.col("film_id") < below)
            .select("category_id", "name", "film_id", "link_category_id").orderBy("film_id"))


def address_pairs_same_city(db: Tables) -> DataFrame:
    """Every ordered pair of different addresses sharing a city.

    The result is quadratic in the size of each city by definition; it is an
    equi-join on the city with a residual inequality, never a cross join.
    """
    a = db["address"].select(F.col("address_id").alias("a_address_id"), F.col("city_id").alias("a_city"),
                             "district")
    b = db["address"].select(F.col("address_id").alias("b_address_id"), F.col("city_id").alias("city_id"))
    joined = a.join(b, (a["a_city"] == b["city_id"]) & (a["a_address_id"] != b["b_address_id"]))
    return joined.select("a_address_id", "b_address_id", "district", "city_id")


def actor_film_titles(db: Tables) -> DataFrame:
    joined = db["actor"].join(db["film_actor"], "actor_id").join(db["film"], "film_id")
    return joined.select("actor_id", "first_name", "last_name", "film_id", "title")


STAGE_SCHEMA = StructType([StructField("stage", StringType()), StructField("rows", LongType()),
                           StructField("matches", LongType()), StructField("stamped", LongType())])

#: Timestamp the row-change example stamps on its inserted actor.
STAMP = dt.datetime(2021, 2, 2, 4, 22, 40)


def actor_row_changes(db: Tables, actor_id: int = 9000000001, namespace: str = NAMESPACE) -> DataFrame:
    """Insert a partial actor row, stamp it, delete it; publish and count after each change."""
    spark = db["actor"].sparkSession
    stamp = F.lit(STAMP).cast("timestamp_ntz")
    new = spark.createDataFrame([(actor_id, "Ada", "Example")], "actor_id BIGINT, first_name STRING, last_name STRING")
    key = F.col("actor_id") == actor_id
    steps = [
        ("inserted", lambda t: insert_rows(t, new)),
        ("updated", lambda t: update_where(t, key, {"last_update": stamp})),
        ("deleted", lambda t: delete_where(t, key)),
    ]
    current = db["actor"]
    rows = []
    for stage, change in steps:
        publish_snapshot(spark, {"actor": change(current)}, namespace)
        current = read_written(spark, namespace, "actor")
        got = current.agg(F.count(F.lit(1)).alias("rows"), F.count_if(key).alias("matches"),
                          F.count_if(key & (F.col("last_update") == stamp)).alias("stamped")).first()
        rows.append((stage, int(got["rows"]), int(got["matches"]), int(got["stamped"])))
    return spark.createDataFrame(rows, STAGE_SCHEMA)

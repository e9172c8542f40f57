"""Connected components of a graph of 64-bit keys, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from martkit.llm.scratch import saved
from martkit.sources.scratch import discard


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns a, b name linked keys; return (key, root) for every key but the roots.

    The root is the component's smallest key.  Each pass first links the larger
    neighbours of every key to its smallest one, then each key and its smaller
    neighbours to the smallest of those, until only stars are left; the number of
    passes grows with the logarithm of the longest path.  Per key only a minimum is
    gathered, so a key with very many neighbours needs no room.  Loops and NULLs are
    left out.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        rest = larger.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        shorter = saved(rest.unionByName(smallest.withColumnRenamed("root", "b")).distinct(), "links")
        discard(links)
        links = shorter
    return links.select(F.col("a").alias("key"), F.col("b").alias("root"))

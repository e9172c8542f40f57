"""Groups of rows that a chain of links joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.scratch import discard, stored


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, first) for every member of the links (a, b): the smallest member that a chain of links leads to.

    Each round tells every member the smallest one among its neighbours, and then lets
    it take over what that one has found, so distances halve and the rounds grow with
    the logarithm of the longest chain.  Only minima are gathered, which Spark combines
    before it shuffles, so one member may have any number of links.  NULLs link nothing.
    """
    links = links.select("a", "b").where("a <> b")
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    first = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("first")).withColumnRenamed("a", "member"), "groups")
    while True:
        # what the neighbours know also goes to the member that stands for this one so far
        known = links.join(first.withColumnRenamed("member", "b"), "b").select("a", "first")
        told = known.join(first.select(F.col("member").alias("a"), F.col("first").alias("to")), "a").select(F.col("to").alias("member"), "first")
        heard = known.withColumnRenamed("a", "member").unionByName(told).unionByName(first)
        heard = stored(heard.groupBy("member").agg(F.min("first").alias("near")), "heard")
        jump = heard.select(F.col("member").alias("near"), F.col("near").alias("far"))
        found = stored(heard.join(jump, "near").select("member", F.least("near", "far").alias("first")), "groups")
        settled = found.join(first, ["member", "first"], "left_anti").isEmpty()
        discard(heard, first)
        if settled:
            discard(links)
            return found
        first = found

"""Distances between members of shared groups, such as people who worked on the same titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.scratch import scratch_folder, stored


def distances(links: DataFrame, member: str, group: str, start: str) -> DataFrame:
    """Steps over shared groups from ``start`` to every member; NULL where no chain leads.

    The search goes in rounds, without a limit: from the members reached last to their
    groups, and from those to members not reached before.  Pairs of members are never
    built, so a group of n members costs n rows.  Links of groups that were searched are
    dropped, so each round reads only what is left of the table.

    ``links`` may repeat rows; those without member or group are ignored.
    """
    spark, folder = links.sparkSession, scratch_folder(links.sparkSession, "reached")
    left = stored(links.select(F.col(member).alias("member"), F.col(group).alias("group")).dropna().distinct(), "links")
    members, step = left.select("member").distinct(), 0

    def reach(found: DataFrame) -> DataFrame:
        path = f"{folder}/distance={step}"
        found.write.parquet(path)
        return spark.read.schema(members.schema).parquet(path)

    frontier = reach(members.where(F.col("member") == F.lit(start)))
    while not frontier.isEmpty():
        step += 1
        groups = stored(left.join(frontier, "member", "left_semi").select("group").distinct(), "groups")
        # a member reached before this round and the last one has no links left
        found = left.join(groups, "group", "left_semi").select("member").distinct().join(frontier, "member", "left_anti")
        left = stored(left.join(groups, "group", "left_anti"), "links")
        frontier = reach(found)
    reached = spark.read.schema(members.schema.add("distance", "long")).parquet(folder)
    return members.join(reached, "member", "left").withColumnRenamed("member", member)


def busiest(links: DataFrame, member: str, group: str) -> str | None:
    """The member of the most distinct groups, the smallest of equals; None without links."""
    counts = links.select(member, group).dropna().distinct().groupBy(member).count()
    found = counts.orderBy(F.desc("count"), member).first()
    return found and found[0]

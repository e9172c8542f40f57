"""Influence that members of a network pass on through shared groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.numbering import number_rows
from martkit.sources.scratch import discard, stored

#: Largest relative change of any member's influence in the last round.
SETTLED = 1e-5


def influence(members: DataFrame, backs: DataFrame, belongs: DataFrame, passed: float = 0.85) -> DataFrame:
    """The one distribution over ``members`` that stays the same when everyone passes theirs on.

    Each member gives the share ``passed`` in equal parts to the groups it backs, and each
    group hands what it gets in equal parts to those who belong to it.  The rest, and all of a
    member that backs nothing, goes to all members in equal parts.  ``members`` has the
    column member, ``backs`` and ``belongs`` have member and group; repeated rows and groups
    without anyone in them do not count.  Returned: member and influence.

    Every round sums what arrives at a group before it is handed on, so neither a member of
    many groups nor a large group is ever paired with others.  The links stay where they are
    while rounds go on; only numbers for members and groups travel.
    """
    belongs = stored(belongs.select("member", "group").dropna().distinct(), "belongs")
    sizes = belongs.groupBy("group").agg((1 / F.count("*")).alias("part"))
    groups = stored(number_rows(sizes, "group", name="to"), "groups")
    names = stored(number_rows(members.select("member").dropna().distinct(), "member", name="id"), "members")
    backs = backs.select("member", "group").dropna().distinct().join(groups, "group").join(names, "member").select("id", "to", "part")
    backs = stored(backs, "backs")
    gives = backs.groupBy("id").agg((1 / F.count("*")).alias("share"))
    inside = belongs.join(groups, "group").join(names, "member").select("to", "id")
    backs, inside = _kept_by(backs, "id"), _kept_by(inside, "to")

    count = names.count()
    even = F.lit(1 / max(1, count))
    state = stored(names.select("id").join(gives, "id", "left").select("id", "share", even.alias("influence"), even.alias("before")), "influence")
    change, given = 1.0, state.where("share is not null").count() / max(1, count)
    while change > SETTLED:
        passes = F.col("influence") * F.col("share") * F.col("part")
        arrived = backs.join(state, "id").groupBy("to").agg(F.sum(passes).alias("each"))
        handed = inside.join(arrived, "to").groupBy("id").agg(F.sum("each").alias("handed"))
        new = passed * F.coalesce("handed", F.lit(0.0)) + (1 - passed * given) / max(1, count)
        after = stored(state.join(handed, "id", "left").select("id", "share", new.alias("influence"), F.col("influence").alias("before")), "influence")
        discard(state)
        state = after
        change, given = state.agg(F.max(F.abs(F.col("before") / F.col("influence") - 1)), F.sum(F.when(F.col("share").isNotNull(), F.col("influence")))).first()
        change, given = change or 0.0, given or 0.0
    for links in (backs, inside):
        links.unpersist()
    return state.join(names, "id").select("member", "influence")


def _kept_by(links: DataFrame, key: str) -> DataFrame:
    """``links`` dealt by ``key`` once and kept by the executors, so that joins by it don't move them again."""
    return links.repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).persist()

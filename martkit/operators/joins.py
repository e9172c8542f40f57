"""Join helpers for filtering by reference and for small lookup sides.

Semi and anti joins are written directly (an outer join plus a NULL test is not
rewritten by the optimizer).  The parent side is reduced to its distinct keys
first, which both bounds what is shuffled and keeps a parent repeated many times
from mattering.

Hot child keys are split off explicitly when asked (``hot_share``): one pass of
Spark's frequent-items sketch finds every key holding at least that share of
the child's rows (at most ``1/hot_share`` candidates, so the list is small and
bounded).  Rows with those keys join a broadcast of just their parent keys,
without shuffling; the remaining rows take the ordinary shuffle join, where no
key is hot any more.  Adaptive execution's own skew split cannot be relied on
here, because the distinct parent keys put an aggregate between the join and
its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count a derived lookup side may have to be broadcast explicitly.
BROADCAST_ROW_LIMIT = 100_000
#: Share of a child's rows from which a key counts as hot and is split off.
HOT_SHARE = 0.01


def _parent_keys(parent: DataFrame, parent_key: str, alias: str) -> DataFrame:
    return parent.select(F.col(parent_key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Candidate keys holding at least ``share`` of the rows (never misses one; may add a few).

    One pass of the frequent-items sketch; the result has at most ``1/share``
    values, so collecting it is bounded whatever the data size.
    """
    found = df.select(key).stat.freqItems([key], support=share).first()
    return [k for k in (found[0] or []) if k is not None]


#: Hot keys to split off: a share of rows to detect them from, or the keys themselves.
Hot = float | list | None


def split_hot_join(left: DataFrame, left_key: str, right: DataFrame, right_key: str, how: str,
                   hot: Hot) -> DataFrame:
    """``left.join(right, left_key == right_key, how)`` with hot left keys split off.

    ``hot`` is a row share to detect hot keys from ``left``, or a list of keys
    already known to be hot (for instance found once on a raw source column).
    ``right`` must hold few rows per key (a distinct key set or per-key
    aggregates), so its rows for the hot keys are bounded by the hot-key count
    and are broadcast; ``how`` keeps every left row on one side of the split
    (inner, left, left_semi, left_anti).
    """
    condition = left[left_key] == right[right_key]
    if isinstance(hot, float):
        hot = hot_keys(left, left_key, hot)
    if not hot:
        return left.join(right, condition, how)
    is_hot = F.col(left_key).isin(hot)
    hot_right = right.where(F.col(right_key).isin(hot))
    hot_part = left.where(is_hot).join(F.broadcast(hot_right), left[left_key] == hot_right[right_key], how)
    cold_left = left.where(~is_hot | F.col(left_key).isNull())
    cold_right = right.where(~F.col(right_key).isin(hot))
    cold_part = cold_left.join(cold_right, cold_left[left_key] == cold_right[right_key], how)
    return hot_part.unionByName(cold_part)


def keep_referenced(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                    hot: Hot = None) -> DataFrame:
    """Child rows whose key equals some parent key exactly; a NULL key never matches."""
    keys = _parent_keys(parent, parent_key, "_pk")
    return split_hot_join(child, child_key, keys, "_pk", "left_semi", hot)


def drop_referenced(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                    hot: Hot = None) -> DataFrame:
    """Child rows whose key equals no parent key; a NULL key is kept (it matches nothing)."""
    keys = _parent_keys(parent, parent_key, "_pk")
    return split_hot_join(child, child_key, keys, "_pk", "left_anti", hot)


def flag_referenced(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, flag: str,
                    hot: Hot = None) -> DataFrame:
    """Child rows with a boolean ``flag``: does the key equal some parent key?

    The parent is reduced to distinct keys, so the left join never multiplies a
    child row.
    """
    keys = _parent_keys(parent, parent_key, "_pk").withColumn("_hit", F.lit(True))
    joined = split_hot_join(child, child_key, keys, "_pk", "left", hot)
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_pk", "_hit")


def flag_listed(child: DataFrame, child_key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Child rows with a boolean ``flag``: is the key in ``keys``, one column of distinct non-NULL keys?

    ``keys`` should be a stored table: with nothing but a shuffle below the join,
    adaptive execution splits the partitions of hot child keys by itself.
    """
    listed = keys.toDF("_pk").withColumn("_hit", F.lit(True))
    joined = child.join(listed, child[child_key] == listed["_pk"], "left")
    return joined.withColumn(flag, F.col("_hit").isNotNull()).drop("_pk", "_hit")


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and Spark picks a shuffle join.
    The check is one small counting job over an already-reduced frame.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

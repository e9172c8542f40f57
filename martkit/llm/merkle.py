"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves.  Within a group they stand in the order of their keys, and every
``width`` neighbours become one node, the SHA-256 of their digests as hex text, until one
node is left for the group.  The groups' nodes, in the order of the groups, become the
root the same way.

A parent keeps a copy of its running hash from before each child went in.  To see what
the root would be with another leaf, folding takes the copy of the leaf's slot, adds the
replacement and only the siblings to its right, and goes on with the parent: siblings to
the left are never hashed again.

A tree is built in stretches of at most ``STRETCH`` neighbours, each in one task at a
time, and the stretches' nodes form the next, much smaller table.  So no task holds a
whole group, however many rows it has, and the number of passes grows with the logarithm
of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from martkit.llm.scratch import saved

#: Most neighbours that one task builds a tree over at a time.
STRETCH = 4096
_NODES = "team string, place long, size long, digest string"
_PATHS = "team string, place long, lefts array<string>, rights array<string>, top string"


def digest_of(*fields: Column | str) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; ``-`` for NULL."""
    def part(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


class Tree:
    """Levels of a tree over neighbouring nodes, with the hash states kept before each slot."""

    def __init__(self, digests: list[str], width: int, height: int) -> None:
        self.width, self.states, self.levels = width, [], [[d.encode() for d in digests]]
        for _ in range(height):
            nodes, states, above = self.levels[-1], [], []
            for first in range(0, len(nodes), width):
                state = sha256()
                for child in nodes[first : first + width]:
                    states.append(state.copy())
                    state.update(child)
                above.append(state.hexdigest().encode())
            self.states.append(states)
            self.levels.append(above)

    def steps(self, place: int) -> Iterator[tuple]:
        """From a leaf upwards: siblings to the left, state of the slot, siblings to the right."""
        for nodes, states in zip(self.levels, self.states):
            first = place - place % self.width
            yield b"".join(nodes[first:place]), states[place], b"".join(nodes[place + 1 : first + self.width])
            place //= self.width


def _height(size: int, width: int) -> int:
    """Levels above ``size`` neighbours until one node is left."""
    height = 0
    while size > 1:
        size, height = -(-size // width), height + 1
    return height


def _levels(width: int) -> int:
    """Levels of a stretch: as many as ``STRETCH`` neighbours fill."""
    levels = 1
    while width ** (levels + 1) <= STRETCH:
        levels += 1
    return levels


def _placed(rows: DataFrame) -> DataFrame:
    """Number the rows of each team from 0 in the order of ``key``; add the size of the team.

    Rows are dealt by ranges of (team, key) and numbered within their range; the ranges'
    counts, a row for each, give the number at which every range starts.
    """
    order = ["team", "key", "leaf", "row"]
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("range", F.shiftright("at", 33))
    runs = rows.groupBy("team", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    team = Window.partitionBy("team")
    runs = runs.select("team", "range", (F.sum("n").over(team.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(team).alias("size"))
    return rows.join(runs, ["team", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _dealt(rows: DataFrame, stretch: int) -> DataFrame:
    """Rows with the number of their stretch, dealt by it; small rows need more tasks than their bytes suggest."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("part", F.expr(f"place div {stretch}")).repartition(tasks, "team", "part")


def _join_up(nodes: DataFrame, width: int) -> DataFrame:
    """Replace every stretch of neighbours by the node above it."""
    levels = _levels(width)

    def join(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by("place")
        size = stretch["size"][0].as_py()
        height = min(levels, _height(size, width))
        top = Tree(stretch["digest"].to_pylist(), width, height).levels[-1][0].decode()
        return pa.table({"team": stretch["team"][:1], "place": stretch["part"][:1], "size": pa.array([-(-size // width ** height)]), "digest": [top]})

    return _dealt(nodes, width ** levels).groupBy("team", "part").applyInArrow(join, _NODES)


def _tables(nodes: DataFrame, width: int) -> list[DataFrame]:
    """Nodes after each pass; the last table has one node for each team."""
    found = [nodes]
    while True:
        found.append(saved(_join_up(found[-1], width), "nodes"))
        if (found[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return found


def _carry_down(nodes: DataFrame, above: DataFrame, width: int) -> DataFrame:
    """Path to the root for every node, given the paths of the nodes above the stretches."""
    levels = _levels(width)

    def carry(stretch: pa.Table, path: pa.Table) -> pa.Table:
        stretch = stretch.sort_by("place")
        tree = Tree(stretch["digest"].to_pylist(), width, min(levels, _height(stretch["size"][0].as_py(), width)))
        lefts, rights, top = (path[name][0].as_py() for name in ("lefts", "rights", "top"))
        own = [list(tree.steps(place)) for place in range(stretch.num_rows)]
        return pa.table({
            "team": stretch["team"], "place": stretch["place"],
            "lefts": pa.array([[left.decode() for left, _, _ in steps] + lefts for steps in own], pa.list_(pa.string())),
            "rights": pa.array([[right.decode() for _, _, right in steps] + rights for steps in own], pa.list_(pa.string())),
            "top": pa.array([top] * stretch.num_rows, pa.string())})

    above = above.withColumnRenamed("place", "part").repartition(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "team", "part")
    return _dealt(nodes, width ** levels).groupBy("team", "part").cogroup(above.groupBy("team", "part")).applyInArrow(carry, _PATHS)


def manifest(rows: DataFrame, width: int = 2) -> DataFrame:
    """Place every row in the tree and fold its replacement to a root.

    ``rows`` has the columns team (string, may be NULL), key (any type with an order), leaf
    (hex digest) and replaced (the digest to fold instead, or NULL for the leaf itself).
    Returned for each row: team, key, leaf, subroot, root, proof (the digests of its
    siblings from the leaf up to the root, left to right, end to end) and folded, the root
    that results from the replacement.

    NULL teams and keys come first.  Rows that share a key stand in the order of their
    leaves.  A group of one row has that row's leaf as its subroot.  An empty table gives
    an empty result.
    """
    # "=" before the name keeps the order and sets a NULL team apart from an empty name
    named = rows.select(F.coalesce(F.concat(F.lit("="), "team"), F.lit("")).alias("team"), "key", "leaf", "replaced")
    leaves = _placed(saved(named.withColumn("row", F.monotonically_increasing_id()), "leaves"))
    tables = _tables(leaves.select("team", "place", "size", F.col("leaf").alias("digest")), width)

    tops = tables[-1].select(F.lit("").alias("team"), F.col("team").alias("key"), F.col("digest").alias("leaf"), F.lit(0).alias("row"))
    tops = saved(_placed(tops), "subroots")
    upper = _tables(tops.select("team", "place", "size", F.col("leaf").alias("digest")), width)
    none = F.array().cast("array<string>")
    paths = upper[-1].select("team", "place", none.alias("lefts"), none.alias("rights"), F.col("digest").alias("top"))
    for nodes in reversed(upper[:-1]):
        paths = _carry_down(nodes, paths, width)
    paths = tops.join(paths, ["team", "place"]).select(F.col("key").alias("team"), F.lit(0).cast("long").alias("place"), "lefts", "rights", "top", F.col("leaf").alias("subroot"))
    subroots = saved(paths, "subroot-paths")
    paths = subroots.drop("subroot")
    for nodes in reversed(tables[1:-1]):
        paths = _carry_down(nodes, paths, width)
    paths = paths.join(subroots.select("team", "subroot"), "team")

    levels, key = _levels(width), leaves.schema["key"].dataType.simpleString()

    def fold(stretch: pa.Table, path: pa.Table) -> pa.Table:
        stretch = stretch.sort_by("place")
        leaf = stretch["leaf"].to_pylist()
        tree = Tree(leaf, width, min(levels, _height(stretch["size"][0].as_py(), width)))
        lefts, rights, top, subroot = (path[name][0].as_py() for name in ("lefts", "rights", "top", "subroot"))
        shared = [(left.encode(), sha256(left.encode()), right.encode()) for left, right in zip(lefts, rights)]
        proofs, folded = [], []
        for place, node in enumerate(stretch["replaced"].to_pylist()):
            node, proof = (node or leaf[place]).encode(), []
            for left, state, right in (*tree.steps(place), *shared):
                state = state.copy()
                state.update(node)
                state.update(right)
                node = state.hexdigest().encode()
                proof += left, right
            proofs.append(b"".join(proof).decode())
            folded.append(node.decode())
        count = stretch.num_rows
        return pa.table({"team": stretch["team"], "key": stretch["key"], "leaf": stretch["leaf"], "subroot": [subroot] * count,
                         "root": [top] * count, "proof": proofs, "folded": folded})

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = paths.withColumnRenamed("place", "part").repartition(tasks, "team", "part")
    found = _dealt(leaves, width ** levels).groupBy("team", "part").cogroup(paths.groupBy("team", "part")).applyInArrow(
        fold, f"team string, key {key}, leaf string, subroot string, root string, proof string, folded string")
    return found.withColumn("team", F.when(F.col("team") != "", F.expr("substring(team, 2)")))

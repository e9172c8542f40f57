"""Exact search for the vectors with the highest inner product, in M-trees.

The index deals vectors to cells around sampled pivots and builds, from each stretch of
vectors, a tree of pages: a node keeps a routing vector, the radius that covers all
below it, and its distance to the routing vector of its parent.  By the triangle
inequality no vector below a node can score more than the routing vector's own
product plus the query's length times the radius, so a best-first search stops at the
first node that cannot reach the answers it has.  The stored distances to the parent
give a weaker bound without computing anything for the node, which saves most of the
products.

Queries go through the index in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from martkit.llm.scratch import in_batches, saved

#: Vectors of a leaf page, branches of an inner node, vectors of a tree.
PAGE, BRANCHES, TREE = 256, 16, 1 << 14
#: Pivots that cells form around, sampled from the vectors.
PIVOTS = 256
#: Queries searched for together.
QUERY_BLOCK = 1 << 14

_PARTS = {"ids": np.int64, "vectors": np.int64, "away": np.float64, "centre": np.float64, "radius": np.float64, "to_parent": np.float64, "low": np.int64, "high": np.int64, "leaf": np.bool_}


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, size = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), width), np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)] = values
    return out


def build_tree(ids: np.ndarray, vectors: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Arrays of a tree over the rows of ``vectors``.

    ``low`` and ``high`` bound a node's children, or a leaf's vectors, which are
    reordered so that those of a page are side by side; ``away`` is each vector's
    distance to the routing vector of its page.
    """
    points, draw = vectors.astype(np.float64), np.random.default_rng(seed)
    nodes, order, away = [], [], np.zeros(len(ids))

    def node(rows: np.ndarray, parent: np.ndarray | None) -> list:
        centre = points[rows].mean(0)
        distance = np.linalg.norm(points[rows] - centre, axis=1)
        return [centre, distance.max(), 0.0 if parent is None else np.linalg.norm(centre - parent), 0, 0, False, rows, distance]

    nodes.append(node(np.arange(len(ids)), None))
    at = 0
    while at < len(nodes):
        own = nodes[at]
        rows = own[6]
        if len(rows) <= PAGE:
            own[3], own[4], own[5] = sum(map(len, order)), sum(map(len, order)) + len(rows), True
            order.append(rows)
            away[rows] = own[7]
        else:
            routes = points[draw.choice(rows, BRANCHES, replace=False)]
            near = (np.square(routes).sum(1) - 2 * points[rows] @ routes.T).argmin(1)
            if np.bincount(near).max() > 0.9 * len(rows):  # mostly equal vectors: in even parts
                near = np.argsort(np.argsort(own[7], kind="stable"), kind="stable") * BRANCHES // len(rows)
            own[3] = len(nodes)
            nodes.extend(node(rows[near == k], own[0]) for k in np.unique(near))
            own[4] = len(nodes)
        own[6] = own[7] = None
        at += 1
    order = np.concatenate(order)
    centre, radius, to_parent, low, high, leaf = (np.array([n[k] for n in nodes]) for k in range(6))
    return {"ids": ids[order], "vectors": vectors[order], "away": away[order], "centre": centre, "radius": radius, "to_parent": to_parent, "low": low, "high": high, "leaf": leaf}


class Best:
    """The k best (score, -id) so far; ``floor`` is a score that the k-th best is known to reach."""

    def __init__(self, k: int, floor: float = -np.inf):
        self.k, self.floor, self.found = k, floor, []

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for pair in zip(scores.tolist(), (-ids).tolist()):
            if len(self.found) < self.k:
                heapq.heappush(self.found, pair)
            elif pair > self.found[0]:
                heapq.heapreplace(self.found, pair)
        if len(self.found) == self.k:
            self.floor = max(self.floor, self.found[0][0])


def search_tree(tree: dict[str, np.ndarray], query: np.ndarray, own: int, best: Best) -> int:
    """Offer ``best`` all vectors of the tree that may belong there, but that with id ``own``; return the products computed."""
    point = query.astype(np.float64)
    length = float(np.linalg.norm(point)) * (1 + 1e-9)
    slack = 1e-6 * (1 + length)
    first = float(tree["centre"][0] @ point)
    queue, computed = [(-(first + length * tree["radius"][0] + slack), 0, first)], 1
    while queue:
        bound, at, product = heapq.heappop(queue)
        if -bound < best.floor:
            break
        low, high = tree["low"][at], tree["high"][at]
        if tree["leaf"][at]:
            rows = low + np.flatnonzero(product + length * tree["away"][low:high] + slack >= best.floor)
            rows = rows[tree["ids"][rows] != own]
            scores = tree["vectors"][rows] @ query
            good = np.flatnonzero(scores >= best.floor)
            if len(good) > best.k:  # only the first k of them by score and id can stay
                good = good[np.lexsort((tree["ids"][rows[good]], -scores[good]))[: best.k]]
            best.offer(scores[good], tree["ids"][rows[good]])
            computed += len(rows)
        else:
            nodes = low + np.flatnonzero(product + length * (tree["to_parent"][low:high] + tree["radius"][low:high]) + slack >= best.floor)
            products = tree["centre"][nodes] @ point
            bounds = products + length * tree["radius"][nodes] + slack
            computed += len(nodes)
            for b, n, p in zip(bounds.tolist(), nodes.tolist(), products.tolist()):
                if b >= best.floor:
                    heapq.heappush(queue, (-b, n, p))
    return computed


def scaled(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component of ``embeddings`` (vec_id, embedding).

    Left out are vectors that are NULL or empty or hold a NULL or a component that is
    not finite or so large that products would not fit 64 bits, and rows without id.
    An id that comes more than once counts once, with the smallest of its vectors.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) * scale >= 1 << 27)
    use = embeddings.where("vec_id is not null and embedding is not null and size(embedding) > 0").where(~F.exists("embedding", bad))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return use.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(vectors: DataFrame, width: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Trees over ``vectors`` (vec_id, vector), a row each, and the ids and vectors of the pivots."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toArrow()
    pivots = _matrix(sample["vector"], width)
    points = pivots.astype(np.float64)

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = _matrix(batch["vector"], width)
        cell = (np.square(points).sum(1) - 2 * own.astype(np.float64) @ points.T).argmin(1)
        return pa.RecordBatch.from_arrays([pa.array(cell), batch["vec_id"], pa.array([x.tobytes() for x in own], pa.binary())], names=["cell", "vec_id", "vector"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tree(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            ids = np.concatenate([x["vec_id"].to_numpy() for x in parts])
            held = np.frombuffer(b"".join(v for x in parts for v in x["vector"].to_pylist()), np.int64).reshape(len(ids), width)
            made = build_tree(ids, held)
            return pa.RecordBatch.from_arrays([pa.array([made[k].astype(kind).tobytes()]) for k, kind in _PARTS.items()], names=list(_PARTS))

        parts, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                piece = batch.slice(at, TREE)
                if n + piece.num_rows > TREE and n:
                    yield tree(parts)
                    parts, n = [], 0
                parts.append(piece)
                n += piece.num_rows
        if n:
            yield tree(parts)

    # cells side by side; a large cell goes on over several partitions
    order = ["cell", F.xxhash64("vec_id")]
    dealt = in_batches(vectors, assign, "cell long, vec_id long, vector binary").repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(dealt.mapInArrow(grow, ", ".join(f"{k} binary" for k in _PARTS)), "vector-trees"), sample["vec_id"].to_numpy(), pivots


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    ``vectors`` and ``queries`` have (vec_id, vector), whole numbers, each id once.  A
    query does not find its own id.  Columns: query_id, rank from 1, vec_id, score.
    Vectors of different lengths are compared as if the shorter went on with zeros.
    """
    spark, schema = vectors.sparkSession, "query_id long, vec_id long, score long"
    vectors = saved(vectors.select("vec_id", "vector"), "vectors")
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], schema)
    trees, pivot_ids, pivots = build_index(vectors, width) if blocks else (None, None, None)
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow()
        if not len(asked) or not len(pivots):
            continue
        ids, points = asked["vec_id"].to_numpy(), _matrix(asked["vector"], width)
        # the k-th best of the pivots is a score that the answer reaches
        sample = np.where(pivot_ids == ids[:, None], np.iinfo(np.int64).min, points @ pivots.T)
        floor = np.sort(sample, axis=1)[:, -k] if len(pivots) > k else np.full(len(ids), -np.inf)
        sent = spark.sparkContext.broadcast((ids, points, floor))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, points, floor = sent.value
            best = [Best(k, f) for f in floor]
            for batch in batches:
                for row in batch.to_pylist():
                    tree = {name: np.frombuffer(row[name], kind) for name, kind in _PARTS.items()}
                    tree["vectors"], tree["centre"] = (tree[name].reshape(-1, width) for name in ("vectors", "centre"))
                    for own, point, b in zip(ids.tolist(), points, best):
                        search_tree(tree, point, own, b)
            rows = np.array([(q, -i, s) for q, b in zip(ids.tolist(), best) for s, i in b.found], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], names=["query_id", "vec_id", "score"])

        found = found.unionByName(trees.mapInArrow(search, schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

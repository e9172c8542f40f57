"""Documents linked by the Jaccard similarity of their word shingles, by PartEnum signatures.

Two sets of similar size whose similarity reaches the threshold differ in few
elements.  For a band of sizes, at most ``k`` of them.  The domain of shingle hashes
is cut into groups and each group into three parts; by the pigeonhole principle some
group holds at most one of the differences, so two of its parts are alike in both
sets.  Each pair of parts of each group is a signature, and sets that share none
cannot be linked.

Unlike sets share signatures too.  An outline of each set, a few bits that cannot
differ in more places than the sets do, tells most of them apart, and sets that
stay near each other form clusters.  Within a cluster the shingle sets themselves
are compared, in blocks of bounded size, and only the links that hold a component
together leave a task.  A large cluster is first compared block by block, with some
of its sets in every block; then only sets outside its largest component meet the
others.  So a set is copied as often as there are blocks of such outsiders, not of
the whole cluster.  Equal sets are one node throughout, so exact copies cost a row each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from martkit.llm.bytetext import distinct_per_text, mix, shingles, words
from martkit.llm.components import connected_components
from martkit.llm.scratch import has_bit, in_batches, key_bits, saved
from martkit.sources.scratch import discard

#: Most documents and shingles of one block of a cluster; a task compares two blocks.
BLOCK_DOCS, BLOCK_SHINGLES = 2000, 1 << 20
#: Sets of a large cluster that are in each of its blocks, about.
PIVOTS = 16
#: 64-bit numbers of an outline.
OUTLINE = 32
#: Most sets with a common signature that are paired one by one; more are compared in blocks of OUTLINES.
FEW, OUTLINES = 16, 1 << 13


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles with their text's index, each text's set size, and a hash of each set (0: empty)."""
    value, owner = distinct_per_text(*shingles(words(texts), size))
    count = np.bincount(owner, minlength=len(texts))
    total = np.zeros(len(texts), np.uint64)
    np.add.at(total, owner, mix(value + np.uint64(77)))
    key = mix(total ^ (count.astype(np.uint64) << np.uint64(40)))
    return value, owner, count, np.where(count > 0, np.maximum(key, np.uint64(1)), np.uint64(0))


def bands(threshold: Fraction, largest: int) -> list[int]:
    """Upper ends of size bands; sets that can be linked lie in one band or in neighbouring ones."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, int((ends[-1] + 1) / threshold)))
    return ends


def signatures(value: np.ndarray, owner: np.ndarray, count: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of each set for its own size band and the next, with the set's index.

    A signature of two empty parts says little.  Linked sets share it only beside
    others, unless as many groups have such parts as are sure to be alike; only then
    are these signatures given too.
    """
    ends = np.array(bands(threshold, int(count.max(initial=0)) + 1) + [1 << 62])
    ends[-1] = int((ends[-2] + 1) / threshold)
    own = np.searchsorted(ends, count)
    found, index = [], []
    for step in (0, 1):
        band = np.minimum(own + step, len(ends) - 1)
        differ = np.floor(2 * float((1 - threshold) / (1 + threshold)) * ends[band] + 1e-9).astype(np.int64)
        spoilt = differ // 2  # groups that can hold two or more differences
        groups = np.where((differ > 0) & (count > 0), spoilt + 1 + spoilt // 10, 0)
        base = np.cumsum(groups) - groups
        use = groups[owner] > 0
        v, o = value[use], owner[use]
        group = ((v >> np.uint64(33)) * groups[o].astype(np.uint64) >> np.uint64(31)).astype(np.int64)
        part = (v & np.uint64(0xFFFFFFFF)) % np.uint64(3)
        cell = (base[o] + group) * 3 + part.astype(np.int64)
        total = np.zeros(int(groups.sum()) * 3, np.uint64)
        np.add.at(total, cell, mix(v))
        filled = np.bincount(cell, minlength=len(total)).reshape(-1, 3)
        total = total.reshape(-1, 3)
        who = np.repeat(np.arange(len(count)), groups)
        number = np.arange(len(who)) - base[who]
        label = mix((band[who].astype(np.uint64) << np.uint64(34)) + (number.astype(np.uint64) << np.uint64(2)))
        bare = np.bincount(who, (filled == 0).sum(1) >= 2, minlength=len(count))
        all_of = (bare >= groups - spoilt)[who]
        for a, b in ((0, 1), (0, 2), (1, 2)):
            keep = all_of | (filled[:, a] + filled[:, b] > 0)
            found.append(mix(total[:, a] + mix(total[:, b] + np.uint64(3 * a + b)) + label)[keep])
            index.append(who[keep])
    return np.concatenate(found), np.concatenate(index)


def linked(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Component of each set, as the index of its first member, by comparing all of them."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    element, seen = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    shared = np.bincount(seen) > 1
    column = np.cumsum(shared) - 1
    owner, seen = owner[shared[seen]], column[seen[shared[seen]]]
    order = np.argsort(seen, kind="stable")
    owner, seen = owner[order], seen[order]
    common = np.zeros((n, n), np.float32)
    width = 2048
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(seen, [low, low + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], seen[a:b] - low] = 1
        common += has @ has.T
    # common/union >= t, with union = both sizes - common, in whole numbers
    top, bottom = threshold.numerator, threshold.denominator
    root = np.arange(n)
    near = [np.flatnonzero((top + bottom) * common[i].astype(np.int64) >= top * (size[i] + size)) for i in range(n)]
    for i in range(n):
        todo = [i] if root[i] == i else []
        while todo:
            more = near[todo.pop()]
            more = more[root[more] > i]
            root[more] = i
            todo.extend(more.tolist())
    return root


def outlines(value: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """A row of OUTLINE numbers for each set; a bit tells whether an odd number of its shingles falls there.

    A shingle that only one of two sets has changes one bit, so outlines differ in at most as many bits as sets in shingles.
    """
    out = np.zeros(n * OUTLINE, np.uint64)
    np.bitwise_xor.at(out, owner * OUTLINE + (value >> np.uint64(6)).astype(np.int64) % OUTLINE, np.uint64(1) << (value & np.uint64(63)))
    return out.reshape(n, OUTLINE)


def may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Whether sets with these outlines and sizes can be as similar as ``threshold``."""
    differ = np.maximum(np.bitwise_count(a ^ b).sum(1, dtype=np.int64), np.abs(size_a - size_b))
    top, bottom = threshold.numerator, threshold.denominator
    return (top + bottom) * differ <= (bottom - top) * (size_a + size_b)


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, OUTLINE)


def shared_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of keys that share a signature, from rows (signature, key) in order.

    If more than FEW keys share it, there is a row (signature, a) for each of them instead.
    """
    def rows(signature: np.ndarray, key: np.ndarray, whole: bool) -> Iterator[pa.RecordBatch]:
        start = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
        size = np.diff(np.append(start, len(key)))
        size = np.repeat(size, size)
        if whole:  # most signatures are those of one set
            signature, key, size = signature[size > 1], key[size > 1], size[size > 1]
        many = (size > FEW) | (not whole)
        if many.any():
            yield pa.RecordBatch.from_arrays([pa.array(signature[many]), pa.array(key[many]), pa.nulls(many.sum(), pa.int64())], names=["signature", "a", "b"])
        pairs = [np.empty((0, 2), np.int64)]
        for step in range(1, FEW):
            same = np.flatnonzero((signature[step:] == signature[:-step]) & ~many[step:])
            pairs.append(np.stack([key[same], key[same + step]], 1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        if len(pairs):
            yield pa.RecordBatch.from_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["signature", "a", "b"])

    signature, key, going = np.empty(0, np.int64), np.empty(0, np.int64), None  # going: a signature whose first keys have left
    for batch in batches:
        signature, key = (np.concatenate([old, batch[name].to_numpy()]) for old, name in ((signature, "signature"), (key, "key")))
        if not len(key):
            continue
        new = np.append(True, (signature[1:] != signature[:-1]) | (key[1:] != key[:-1]))
        signature, key = signature[new], key[new]
        if going is not None:
            more = np.searchsorted(signature, going, "right")
            if more:
                yield from rows(signature[:more], key[:more], False)
            signature, key = signature[more:], key[more:]
            if not len(key):
                continue
            going = None
        last = np.searchsorted(signature, signature[-1])  # it may go on in the next batch
        if last:
            yield from rows(signature[:last], key[:last], True)
        signature, key = signature[last:], key[last:]
        if len(key) > FEW:
            yield from rows(signature, key, False)
            signature, key, going = signature[:0], key[:0], signature[-1]
    if len(key):
        yield from rows(signature, key, True)


def _meet(members: DataFrame, group: str, own: Column, others: Column) -> DataFrame:
    """A row of ``members`` for each block where part ``own`` of its group meets one of the parts ``others``."""
    names = [name for name in members.columns if name != group]
    dealt = members.select("*", own.alias("own"), F.explode(others).alias("other"))
    return dealt.select(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("block"), *names)


def _parts(n: Column, shingles: Column) -> Column:
    """Into how many blocks so many sets with so many shingles are dealt."""
    return F.ceil(F.greatest(n / BLOCK_DOCS, shingles / BLOCK_SHINGLES)).cast("int")


def _part(n: str) -> Column:
    return F.pmod(F.xxhash64("key"), F.greatest(F.col(n), F.lit(1))).cast("int")


def block_by_block(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each of ``sets`` (key, n_shingles, ...) in one block of its cluster, and some in every block.

    ``clusters`` has key, cluster, and of the cluster the number of its sets and blocks: n, blocks.
    """
    members = sets.join(clusters, "key")
    everywhere = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("key", F.lit(1)), F.ceil(F.col("n") / PIVOTS)) == 0)
    own = _part("blocks")
    return _meet(members, "cluster", F.lit(0), F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))).select("block", *sets.columns)


def outsiders_with_all(sets: DataFrame, clusters: DataFrame, roots: DataFrame) -> DataFrame:
    """Blocks in which the sets outside the largest component of their cluster meet all of its sets.

    ``roots`` (key, root) are the components so far.  Clusters of one block or one component are done.
    """
    members = clusters.where("blocks > 1").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")).join(sets.select("key", "n_shingles"), "key")
    parts = members.groupBy("cluster", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = parts.groupBy("cluster").agg(F.max(F.struct("n", "root", "shingles")).alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles")).where("n > main.n")
    largest = largest.select("cluster", F.col("main.root").alias("main"), _parts(F.col("main.n"), F.col("main.shingles")).alias("inside"),
                             _parts(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("outside"))
    members = sets.join(members.select("key", "cluster", "root").join(largest, "cluster"), "key")
    out = F.col("root") != F.col("main")
    own = F.when(out, _part("outside")).otherwise(F.col("outside") + _part("inside"))
    last = F.when(out, F.col("outside") + F.col("inside")).otherwise(F.col("outside")) - 1
    return _meet(members, "cluster", own, F.sequence(F.lit(0), last)).select("block", *sets.columns)


def link_components(docs: DataFrame, size: int, threshold: Fraction) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, n_shingles, key) of all documents, and (key, root) of keys linked to a smaller one."""
    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, count, key = _sets(batch["text"], size)
        return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(count), pa.array(key.view(np.int64))], names=["doc_id", "n_shingles", "key"])

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, owner, count, key = _sets(batch["text"], size)
        first = np.zeros(len(key), bool)
        first[np.unique(key, return_index=True)[1]] = True  # copies within the batch count once
        use = first[owner]
        signature, index = signatures(value[use], owner[use], np.where(first, count, 0), threshold)
        return pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(key[index].view(np.int64))], names=["signature", "key"])

    rows = saved(in_batches(docs.select("doc_id", "text"), measure, "doc_id long, n_shingles long, key long"), "shingle-sets")
    signed = in_batches(docs.select("text"), sign, "signature long, key long")
    shared = signed.repartition("signature").sortWithinPartitions("signature", "key").mapInArrow(shared_signatures, "signature long, a long, b long")
    shared = saved(shared.distinct(), "shared-signatures")
    wanted = saved(shared.select("a").union(shared.select("b")).dropna().distinct().toDF("key"), "wanted-sets")
    bits = key_bits(wanted)

    def contents(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, owner, count, key = _sets(batch["text"], size)
        ends = np.concatenate([[0], np.cumsum(count)])
        keep = np.zeros(len(key), bool)
        keep[np.unique(key, return_index=True)[1]] = True
        keep = np.flatnonzero(keep & has_bit(bits, key) & (count > 0))
        outline = outlines(value, owner, len(key))
        columns = [pa.array(key[keep].view(np.int64)), pa.array(count[keep]), pa.array([outline[i].tobytes() for i in keep], pa.binary()),
                   pa.array([value[ends[i] : ends[i + 1]].tobytes() for i in keep], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["key", "n_shingles", "outline", "shingles"])

    sets = in_batches(docs.select("text"), contents, "key long, n_shingles long, outline binary, shingles binary")
    sets = saved(sets.join(wanted, "key", "left_semi").dropDuplicates(["key"]), "wanted-shingles")
    clusters = _clusters(shared, sets.select("key", "n_shingles", "outline"), threshold)
    discard(shared, wanted)

    def edges(keys: list[int], held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array(keys, np.int64)
        return keys, keys[linked([np.frombuffer(x, np.uint64) for x in held], threshold)]

    held = sets.select("key", "shingles", "n_shingles")
    links = saved(_in_blocks(block_by_block(held, clusters), ["shingles"], edges), "set-links")
    roots = connected_components(links)
    if not clusters.where("blocks > 1").isEmpty():
        more = _in_blocks(outsiders_with_all(held, clusters, roots), ["shingles"], edges)
        roots = connected_components(links.unionByName(more))
    discard(clusters, sets, links)
    return rows, roots


def _in_blocks(dealt: DataFrame, columns: list[str], edges: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links (a, b) that ``edges`` finds among the keys of each block, given them and their values in ``columns``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(members: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
            if len(members) > 1:
                a, b = edges(list(members), *map(list, zip(*members.values())))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        at, members = None, {}
        for batch in batches:
            for block, key, *held in zip(*(batch[k].to_pylist() for k in ("block", "key", *columns))):
                if block != at:
                    yield from found(members)
                    at, members = block, {}
                members[key] = held
        yield from found(members)

    return dealt.select("block", "key", *columns).repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long").where("a <> b")


def _clusters(shared: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keys that a chain of near outlines connects: key, cluster, and the cluster's numbers of sets and blocks, n and blocks."""
    def near(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = may_link(_numbers(batch["outline_a"]), _numbers(batch["outline_b"]), batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), threshold)
        return batch.select(["a", "b"]).filter(pa.array(keep))

    def edges(keys: list[int], sizes: list[int], held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        keys, sizes, outline = np.array(keys, np.int64), np.array(sizes, np.int64), np.frombuffer(b"".join(held), np.uint64).reshape(-1, OUTLINE)
        left, todo, centre = np.arange(len(keys)), [], np.arange(len(keys))
        while len(left):
            if not todo:
                todo, left = [left[0]], left[1:]
            at = todo.pop()
            close = may_link(outline[left], outline[at], sizes[left], sizes[at], threshold)
            centre[left[close]] = at
            todo.extend(left[close])
            left = left[~close]
        return keys, keys[centre]

    a, b = (sets.toDF(side, f"size_{side}", f"outline_{side}") for side in "ab")
    few = in_batches(shared.where("signature is null").select("a", "b").join(a, "a").join(b, "b"), near, "a long, b long")
    many = shared.where("signature is not null").select("signature", F.col("a").alias("key"))
    sizes = many.groupBy("signature").agg(F.ceil(F.count("*") / OUTLINES).cast("int").alias("blocks"))
    many = _meet(many.join(sizes, "signature").join(sets, "key"), "signature", _part("blocks"), F.sequence(F.lit(0), F.col("blocks") - 1))
    found = connected_components(few.unionByName(_in_blocks(many, ["n_shingles", "outline"], edges)))
    found = found.select("key", F.col("root").alias("cluster")).unionByName(found.select("root", "root").distinct().toDF("key", "cluster"))
    sizes = found.join(sets.select("key", "n_shingles"), "key").groupBy("cluster").agg(F.count("*").alias("n"), _parts(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    return saved(found.join(sizes, "cluster").select("key", "cluster", "n", "blocks"), "clusters")


def similar_documents(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """A row per document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Words are lower-cased (A-Z) and end at white space; a document's set holds its
    distinct runs of ``size`` words, or all words as one run if there are fewer.  Two
    documents are linked when their sets' Jaccard similarity is at least
    ``threshold``; component_id is the smallest doc_id that links lead to.  A NULL
    text, or one without words, has an empty set and no links.  Rows may share a
    doc_id; a NULL doc_id counts in a component only if it holds no other.
    """
    rows, roots = link_components(docs, size, Fraction(str(threshold)))
    names = rows.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("least")).join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = saved(names, "roots")
    least = names.groupBy("root").agg(F.min("least").alias("component_id"))
    named = names.select("key", "root").join(least, "root").select("key", "component_id")
    return rows.join(named, "key", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each component: that of the smallest doc_id.

    Documents without words all stay.  All columns are kept.  A document without
    doc_id stays only if its component has none with one.
    """
    absent = -(1 << 63)
    rows, roots = link_components(docs, size, Fraction(str(threshold)))
    chosen = rows.where("n_shingles > 0").groupBy("key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"))).alias("first"))
    chosen = chosen.join(roots, "key", "left").groupBy(F.coalesce("root", "key").alias("root")).agg(F.min(F.struct("first", "key")).alias("first"))
    chosen = chosen.select(F.coalesce("first.first.id", F.lit(absent)).alias("_kept_id"), F.col("first.key").alias("_kept_key"))
    names = docs.columns

    def keyed(batch: pa.RecordBatch) -> pa.RecordBatch:
        key = _sets(batch["text"], size)[3]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(key.view(np.int64))], names=[*names, "__set_key"])

    schema = T.StructType([*docs.schema, T.StructField("__set_key", T.LongType())])
    with_key = in_batches(docs, keyed, schema).withColumn("__set_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(absent)))
    empty = with_key.where("__set_key = 0")
    full = with_key.where("__set_key <> 0").join(chosen, (F.col("__set_id") == F.col("_kept_id")) & (F.col("__set_key") == F.col("_kept_key")), "left_semi").dropDuplicates(["__set_id", "__set_key"])
    return full.unionByName(empty).select(*names)

"""Near-duplicate vectors found with a forest of random-projection trees.

Each tree splits the vectors again and again along random directions, near the median,
where few close vectors are parted.  Vectors that share a leaf of any tree are compared
exactly.  A large group of near copies stays in one leaf, however large it is.

The trees are fitted on a sample of the distinct vectors: ``PER_LEAF`` for each leaf that
the table needs, within ``SMALLEST_SAMPLE`` and ``LARGEST_SAMPLE``.  Every vector then
goes to one leaf of each tree, and the trees are compared in turn, so that each tree moves
every vector once.  Tables too large for the largest sample get larger leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ledgerloom.llm.components import components
from ledgerloom.llm.stored import chance, stored, without_shuffle_files
from ledgerloom.llm.text_units import map_batches

#: Vectors compared with each other at once, and how many of them are multiplied at a time.
LEAF = 4096
STRIPE = 512
#: Sampled vectors for each leaf, and the limits of a sample.
PER_LEAF = 32
SMALLEST_SAMPLE = 4096
LARGEST_SAMPLE = 1 << 17
#: Splits above a leaf at most.
LEVELS = 30
#: Random directions tried for a split, the points it is chosen from, and the share of their links it may part.
TRIES = 4
CHOSEN_FROM = 1024
PARTED = 0.05


def packed_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``mark`` and ``vector``: the components as bytes and a digest of them.

    Both are null where the vector is null, zero, or has a component that is null or not
    finite.  Single precision is kept as it is, anything else becomes double precision.
    """
    kind = vectors.schema[vector].dataType
    single = isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)

    def task():
        def packed(values: np.ndarray) -> bytes | None:
            return (values + 0).tobytes() if np.isfinite(values).all() and values.any() else None  # no -0

        def batch(rows: pa.RecordBatch) -> dict:
            column = rows.column(1)
            values = column.values.to_numpy(zero_copy_only=False).astype(_type(single))  # null becomes nan
            ends = column.offsets.to_numpy()
            there = column.is_valid().to_pylist()
            made = [packed(values[a:b]) if ok else None for ok, a, b in zip(there, ends, ends[1:], strict=False)]
            return {"id": rows.column(0), "vector": made}

        return batch

    made = map_batches(vectors, [key, vector], "id bigint, vector binary", task)
    return made.select("id", F.unhex(F.md5("vector")).alias("mark"), "vector")


def _type(single: bool) -> type:
    return np.float32 if single else np.float64


def _units(packed: list[bytes], single: bool) -> np.ndarray:
    """Vectors of one size at length one, in double precision."""
    points = np.frombuffer(b"".join(packed), dtype=_type(single)).reshape(len(packed), -1).astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _split(points: np.ndarray, rng: np.random.Generator, share: float, threshold: float) -> tuple | None:
    """A direction and a border that part few of the points' links, or None."""
    lengths = np.linalg.norm(points, axis=1)
    near = points @ points.T >= threshold * np.outer(lengths, lengths)
    np.fill_diagonal(near, False)
    links = near.sum() / 2
    few = len(points) if links < len(points) / 4 else PARTED * links  # so few links tell nothing
    first = max(1, int(share * len(points)))
    for _ in range(TRIES):
        direction = rng.standard_normal(points.shape[1])
        along = points @ direction
        order = np.argsort(along)
        along, ordered = along[order], near[np.ix_(order, order)]
        # Links between the first k points and the others, for k from 1.
        parted = np.cumsum(ordered.sum(axis=1) - 2 * np.tril(ordered).sum(axis=1))[:-1]
        fit = (parted <= few) & (along[:-1] < along[1:])
        fit[: first - 1] = fit[len(points) - first :] = False
        borders = np.flatnonzero(fit)
        if len(borders):
            best = borders[np.abs(borders + 1 - len(points) / 2).argmin()]
            return direction, float(along[best] + along[best + 1]) / 2
    return None


def fit(
    points: np.ndarray, seed: int, share: float, levels: int, threshold: float = 0.9, smallest: float = 8
) -> dict[int, tuple]:
    """The splits of one tree by node in heap order: a direction and the border along it.

    Each side of a border gets at least ``share`` of the points.  Nodes with up to
    ``smallest`` points are not split, nor are those whose points lie so close together
    that every split would part many with a cosine of ``threshold``.
    """
    rng = np.random.default_rng(seed)
    splits: dict[int, tuple] = {}
    waiting = [(0, rng.permutation(len(points)))]
    while waiting:
        node, inside = waiting.pop()
        if node >= (1 << levels) - 1 or len(inside) <= max(8, smallest):
            continue
        split = _split(points[inside[:CHOSEN_FROM]], rng, share, threshold)
        if split is None:
            continue
        splits[node] = split
        above = points[inside] @ split[0] > split[1]
        waiting += [(2 * node + 1, inside[~above]), (2 * node + 2, inside[above])]
    return splits


def descend(points: np.ndarray, splits: dict[int, tuple]) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves of a tree, each with the positions of the points that reach it."""
    waiting = [(0, np.arange(len(points)))]
    while waiting:
        node, inside = waiting.pop()
        if node in splits and len(inside):
            direction, border = splits[node]
            above = points[inside] @ direction > border
            waiting += [(2 * node + 1, inside[~above]), (2 * node + 2, inside[above])]
        elif len(inside):
            yield node, inside


def plant(packed: DataFrame, sizes: dict[int, int], trees: int, share: float, threshold: float, single: bool) -> dict:
    """Fit every tree in a task of its own: splits by tree and by the vectors' size in bytes.

    ``sizes`` has the number of distinct vectors of each size.  Only sizes with more
    vectors than fit into a leaf are split.
    """
    leaf = LEAF
    large = {size: count for size, count in sizes.items() if count > leaf}
    if not large:
        return {}
    chosen = F.lit(0.0)
    for size, count in large.items():
        rows = min(max(SMALLEST_SAMPLE, PER_LEAF * count / leaf), LARGEST_SAMPLE)
        chosen = F.when(F.octet_length("vector") == size, F.lit(rows / count)).otherwise(chosen)
    # By the digest, so equal vectors are all in the sample or all left out.
    sample = packed.where(chance("mark") < chosen).dropDuplicates(["mark"]).select(
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.octet_length("vector").alias("size"), "vector"
    )

    def fitted(group: pa.Table) -> pa.Table:
        tree, size = (group.column(name)[0].as_py() for name in ("tree", "size"))
        units = _units(sorted(group.column("vector").to_pylist()), single)
        splits = fit(units, tree, share, LEVELS, threshold, len(units) * leaf / large[size])
        columns = [[tree] * len(splits), [size] * len(splits), list(splits)]
        columns += [[d.tobytes() for d, _ in splits.values()], [b for _, b in splits.values()]]
        types = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.float64())
        names = ["tree", "size", "node", "direction", "border"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    schema = "tree int, size int, node int, direction binary, border double"
    found: dict = {}
    # One row per split: at most one for every few sampled vectors.
    for tree, size, node, direction, border in sample.groupBy("tree", "size").applyInArrow(fitted, schema).collect():
        found.setdefault((tree, size), {})[node] = np.frombuffer(direction), border
    return found


def assign(rows: DataFrame, forest: dict, trees: int, single: bool) -> DataFrame:
    """Add ``leaves``: the leaf of each tree that the vector belongs to."""
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def task():
        def batch(rows: pa.RecordBatch) -> dict:
            vectors = rows.column(2).to_pylist()
            sizes = np.array([len(v) for v in vectors])
            leaves = np.zeros((len(vectors), trees), dtype=np.int32)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                units = _units([vectors[i] for i in own], single)
                for tree in range(trees):
                    for leaf, inside in descend(units, shared.value.get((tree, int(size)), {})):
                        leaves[own[inside], tree] = leaf
            return {"id": rows.column(0), "copies": rows.column(1), "vector": rows.column(2), "leaves": leaves.tolist()}

        return batch

    return map_batches(rows, ["id", "copies", "vector"], "id bigint, copies bigint, vector binary, leaves array<int>", task)


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each can reach by links ``a``-``b`` and those in ``labels``."""
    a, b = np.concatenate([a, np.arange(len(labels))]), np.concatenate([b, labels])
    while True:
        lower = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, lower)
        np.minimum.at(new, b, lower)
        np.minimum.at(new, labels[a], lower)
        np.minimum.at(new, labels[b], lower)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def compare(rows: DataFrame, tree: int, threshold: float, single: bool) -> DataFrame:
    """What the leaves of one tree add: ``id``, ``others`` and ``least``.

    ``others`` counts the linked vectors, with their copies, that no earlier tree has in
    the same leaf; ``least`` is the smallest id reached by links within the leaf.
    A leaf with more than ``LEAF`` members is dealt into blocks, and each two of its
    blocks are compared in a group of their own, so no group outgrows a task.
    """
    placed = rows.withColumn("leaf", F.get("leaves", F.lit(tree))).withColumn("size", F.octet_length("vector"))
    counts = placed.groupBy("size", "leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(LEAF)).alias("blocks"))
    large = stored(counts.where("blocks > 1"), "large-leaves")
    dealt = (
        placed.join(F.broadcast(large), ["size", "leaf"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})
        .select("size", "leaf", "a", "b", "own", "id", "copies", "vector", "leaves")
    )

    def links(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")  # so that the smallest position has the smallest id
        first, second = group.column("a")[0].as_py(), group.column("b")[0].as_py()
        ids, own, copies = (group.column(name).to_numpy() for name in ("id", "own", "copies"))
        points = _units(group.column("vector").to_pylist(), single)
        leaves = group.column("leaves").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        others, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        opposite = points[right]
        for start in range(0, len(left), STRIPE):
            stripe = left[start : start + STRIPE]
            begin = start if first == second else 0  # each two vectors of a block once
            i, j = np.divmod(np.flatnonzero(points[stripe] @ opposite[begin:].T >= threshold), len(right) - begin)
            a, b = stripe[i], right[begin:][j]
            if first == second:
                a, b = a[a < b], b[a < b]
            if not len(a):
                continue
            labels = _joined(labels, a, b)
            new = np.ones(len(a), dtype=bool)
            for earlier in range(tree):
                new &= leaves[a, earlier] != leaves[b, earlier]
            np.add.at(others, a[new], copies[b[new]])
            np.add.at(others, b[new], copies[a[new]])
        told = (others > 0) | (labels != np.arange(len(ids)))
        return pa.table({"id": ids[told], "others": others[told], "least": ids[labels[told]]})

    return dealt.groupBy("size", "leaf", "a", "b").applyInArrow(links, "id bigint, others bigint, least bigint")


def near_duplicates(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    trees: int = 10,
    share: float = 0.1,
) -> DataFrame:
    """Per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with a cosine of at least ``threshold``;
    the component is the smallest key reachable by links, and that vector is kept.
    Equal vectors link with each other and are compared with the rest once.  Vectors that
    are null, zero or hold null or non-finite components link with nothing.  Vectors of
    different lengths do not link.  Keys are integers; rows that repeat a key are
    returned each and count as one vector.  Other columns are left behind.
    """
    packed = packed_vectors(vectors, key, vector)
    single = isinstance(vectors.schema[vector].dataType.elementType, FloatType)
    usable = packed.where("vector is not null and id is not null")
    with without_shuffle_files(vectors.sparkSession):
        members = stored(packed.select("id", "mark", F.octet_length("vector").alias("size")), "vectors")
        groups = members.where("mark is not null and id is not null").groupBy("mark", "size")
        copies = stored(groups.agg(F.min("id").alias("chosen"), F.countDistinct("id").alias("copies")), "distinct-vectors")
        # One row per length of vectors.
        sizes = dict(map(tuple, copies.groupBy("size").count().collect()))
        forest = plant(usable, sizes, trees, share, threshold, single)
        distinct = usable.dropDuplicates(["mark"]).select("mark", "vector").join(copies, "mark")
        rows = distinct.select(F.col("chosen").alias("id"), "copies", "vector")
        rows = stored(assign(rows, forest, trees, single), "leaves")
        # Without splits, all trees are one leaf and the first has compared everything.
        used = trees if forest else 1
        found = reduce(DataFrame.union, [stored(compare(rows, t, threshold, single), "links") for t in range(used)])
        counts = found.groupBy(F.col("id").alias("chosen")).agg(F.sum("others").alias("others"))
        labels = stored(components(found, "id", "least").withColumnRenamed("id", "chosen"), "components")
        classes = copies.join(counts, "chosen", "left").join(labels, "chosen", "left").select(
            "mark",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "chosen").alias("component"),
        )
    return members.join(classes, "mark", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )

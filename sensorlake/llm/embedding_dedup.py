"""Exact links between near-equal embeddings, with cover trees that are traversed in pairs.

The vectors of a label are dealt to blocks, each block becomes a cover tree: nested
levels of centres with halving radii, every vector within the radius of its centre.
Two trees are descended together, level by level; a pair of nodes goes on only if its
centres are no farther apart than the greatest distance of a link and both nodes'
covering radii allow. What reaches the leaves is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensorlake.llm.blocks import in_blocks, numbers, spread, usable, vectors
from sensorlake.llm.graph import components

SMALLEST = 0.1  # radius of the lowest level above the leaves; links are about 0.2 long
SLACK = 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from the root to the leaves: each node's centre, its parent's place in the level above, its covering radius.

    ``points`` have length 1. A centre stays one at all lower levels. A level is left
    out unless it has twice as many nodes as the one above: it would tell little more.
    """
    everyone = np.arange(len(points))
    apart = distances(points, points)
    np.fill_diagonal(apart, 0)
    centres, at = np.zeros(1, np.int64), np.zeros(len(points), np.int64)
    levels, above, radius = [(centres, np.zeros(1, np.int64), apart[:1].max(axis=1))], at, 1.0
    while radius > SMALLEST / 2 and 2 * len(levels[-1][0]) <= len(points):
        own = apart[everyone, centres[at]]
        far, new = own > radius, []
        for point in np.flatnonzero(far):
            if far[point]:
                new.append(point)
                far &= (apart[point] > radius) | (at != at[point])
        if new:
            near = apart[:, new]
            near[at[:, None] != at[new]] = np.inf
            nearest = near.argmin(axis=1)
            at = np.where(near[everyone, nearest] < own, len(centres) + nearest, at)
            centres = np.concatenate([centres, new])
        if len(centres) >= 2 * len(levels[-1][0]):
            cover = np.zeros(len(centres))
            np.maximum.at(cover, at, apart[everyone, centres[at]])
            levels.append((centres, above[centres], cover))
            above = at
        radius /= 2
    return [*levels, (everyone, above, np.zeros(len(points)))]


def linked(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which vectors of length 1 in ``a`` have a cosine of ``least`` or more with which in ``b``."""
    farthest = np.sqrt(2 - 2 * least) + SLACK
    alive = np.ones((1, 1), bool)
    tree = cover_tree(a)
    trees = [tree, tree if b is a else cover_tree(b)]
    height = max(map(len, trees))
    # The lower tree waits at its root, so that both reach their leaves together.
    *nodes, leaves = zip(*([x[0]] * (height - len(x)) + x for x in trees))
    for (own, up, reach), (other, up_other, reach_other) in nodes:
        alive = alive[np.ix_(up, up_other)]
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        near = distances(a[own[rows]], b[other[columns]]) <= farthest + reach[rows, None] + reach_other[columns] + SLACK
        alive[np.ix_(rows, columns)] &= near
    alive = alive[np.ix_(leaves[0][1], leaves[1][1])]
    rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    alive[np.ix_(rows, columns)] &= a[rows] @ b[columns].T >= least
    return alive


def roots(links: np.ndarray, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id that each row and each column reaches over the links; its own id without any."""
    own, other, most = own.copy(), other.copy(), np.iinfo(np.int64).max
    rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
    links = links[np.ix_(rows, columns)]
    while True:
        from_other = np.minimum(own[rows], np.where(links, other[columns], most).min(axis=1, initial=most))
        from_own = np.minimum(other[columns], np.where(links, from_other[:, None], most).min(axis=0, initial=most))
        if (from_other == own[rows]).all() and (from_own == other[columns]).all():
            return own, other
        own[rows], other[columns] = from_other, from_own


def compare(batches, least: float):
    """For each pair of blocks: the vectors with links, how many, and the least id that they reach."""
    for batch in batches:
        for same, a, b in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            sides = [vectors(x, "vector") for x in ((a,) if same else (a, b))]
            sides = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in sides]
            own, other = numbers(a, "id"), numbers(b, "id")
            links = linked(sides[0], sides[-1], least)
            if same:
                np.fill_diagonal(links, False)
            n = links.sum(axis=1), links.sum(axis=0)
            found = roots(links, own, other)
            every = [np.concatenate(x) for x in ((own, other), n, found)] if not same else [own, n[0], found[0]]
            some = every[1] > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[some].astype(np.int64)) for x in every], names=["id", "n", "root"])


def link_embeddings(
    embeddings: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label", size: int = 1024
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every id.

    Vectors of the same label with a cosine of ``least`` or more are linked;
    ``component_id`` is the least id that links lead to, and its vector is kept.
    Null labels, and vectors that are null, empty, zero or hold null or non-finite
    components, have no links; vectors of different lengths aren't compared. Ids are
    taken to be unique: rows that repeat one count as links to each other and give
    one row of the result. Only counts and one edge a vector leave a pair of blocks.
    """
    rows = embeddings.where(usable(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull()).select(
        F.col(label).alias("label"), F.size(vector).alias("length"), F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    blocks = in_blocks(rows, ["label", "length"], "id", size)
    group = ["label", "length"]
    keys = blocks.select(*group, F.col("block").alias("a")).join(blocks.select(*group, F.col("block").alias("b")), group).where("a <= b")
    pairs = keys.join(blocks.select(*group, F.col("block").alias("a"), F.col("rows").alias("own")), [*group, "a"]).join(
        blocks.select(*group, F.col("block").alias("b"), F.col("rows").alias("other")), [*group, "b"]
    )
    found = spread(pairs.select(F.expr("a = b").alias("same"), "own", "other"), keys).mapInArrow(lambda x: compare(x, least), "id bigint, n bigint, root bigint").persist()
    linked_to = components(found.select("id", "root"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    every = embeddings.select(F.col(key).alias("id")).distinct().join(counts, "id", "left").join(linked_to, "id", "left")
    component = F.coalesce("component", "id")
    return every.select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))

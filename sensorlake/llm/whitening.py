"""Whitening of embeddings from exact covariances, with bit-sliced cross-products.

The components are whole numbers. Those of a dimension, less the least of them, are
sliced into bit planes, each packed across the vectors into words of 64 bits. The product
of two dimensions is the sum over pairs of their planes of the bits that both have, weighted by the
planes' powers of two, which is exact. Sums are centred as whole numbers too, before
the eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sensorlake.llm.blocks import usable
from sensorlake.session import reliable_checkpoint

WORD = 64


def whole_numbers(vector: Column, steps: int = 256) -> Column:
    """Each component as the whole number of ``steps`` of a unit at or below it."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The planes of each column of ``values``, least bit first, as words: columns x bits x words."""
    rows = np.zeros((-(-len(values) // WORD) * WORD, values.shape[1]), np.int64)
    rows[: len(values)] = values
    planes = rows.T[:, None, :] >> np.arange(bits)[:, None] & 1
    return np.ascontiguousarray(np.packbits(planes.astype(np.uint8), axis=2)).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """The exact sum over the rows of the product of each two columns, as Python's whole numbers."""
    least = values.min(axis=0)
    shifted = values - least
    bits = max(1, int(shifted.max()).bit_length())
    planes = bit_planes(shifted, bits)
    columns, flat = len(planes), planes.reshape(len(planes) * bits, -1)
    common = np.array([np.bitwise_count(flat & own).sum(axis=1, dtype=np.int64) for own in flat])
    weights = np.array([1 << i for i in range(bits)], object)
    products = common.astype(object).reshape(columns, bits, columns, bits).dot(weights).transpose(0, 2, 1).dot(weights)
    sums, base = shifted.sum(axis=0).astype(object), least.astype(object)
    return products + np.outer(base, sums) + np.outer(sums, base) + len(values) * np.outer(base, base)


class Whitening(NamedTuple):
    """What whitens vectors of one length: their number, sums and covariance's trace, its greatest eigenvalues and their vectors."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray


def scatter(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vector: how many there are, the sum of every component and of every product of two.

    The driver gets one number for each two dimensions, however many vectors there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.column(0).filter(pa.array(lengths == length))
                values = own.flatten().to_numpy().reshape(-1, length)
                values = np.hstack([values, np.ones((len(values), 1), np.int64)])  # its products are the sums, and the number of rows
                totals[length] = totals.get(length, 0) + cross_products(values)
        for length, found in totals.items():
            i, j = np.triu_indices(length + 1)
            columns = [np.full(len(i), length), i, j, [Decimal(x) for x in found[i, j]]]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, [*[pa.int32()] * 3, pa.decimal128(38, 0)])], names=["length", "i", "j", "total"])

    parts = vectors.mapInArrow(run, "length int, i int, j int, total decimal(38,0)")
    found: dict[int, np.ndarray] = {}
    for length, i, j, total in parts.groupBy("length", "i", "j").agg(F.sum("total").alias("total")).collect():
        own = found.setdefault(length, np.zeros((length + 1, length + 1), object))
        own[i, j] = own[j, i] = int(total)
    return {length: (own[-1, -1], own[-1, :-1], own[:-1, :-1]) for length, own in found.items()}


def fit(vectors: DataFrame, components: int = 4) -> dict[int, Whitening]:
    """For each length of vector, what whitens it by up to ``components`` principal components.

    ``vectors`` has one column of arrays of bigint, none of them null or empty, and every
    row counts. Components without variance are left out.
    """
    found = {}
    for length, (n, sums, products) in scatter(vectors).items():
        covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(float)
        values, axes = np.linalg.eigh(covariance)
        best = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * max(values[-1], 1e-300)]
        found[length] = Whitening(n, sums, float(np.trace(covariance)), values[best], axes[:, best])
    return found


def project(rows: DataFrame, model: dict[int, Whitening], vector: str = "vector") -> DataFrame:
    """``rows`` with ``n``, ``deviation`` and ``components``: an array of the whitened vector's values.

    ``deviation`` is the exact sum of the squares of n times a component less its sum. ``rows``
    may only hold vectors of lengths that the model knows.
    """
    keep = [x for x in rows.columns if x != vector]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(len(keep))
            lengths = held.value_lengths().to_numpy()
            n, deviation, whitened = np.zeros(len(held), np.int64), np.zeros(len(held), object), np.empty(len(held), object)
            for length in np.unique(lengths).tolist():
                own, at = shared.value[length], np.flatnonzero(lengths == length)
                values = held.take(pa.array(at)).flatten().to_numpy().reshape(-1, length)
                apart = values.astype(object) * own.n - own.sums
                n[at], deviation[at] = own.n, (apart * apart).sum(axis=1)
                found = (apart / own.n).astype(float) @ own.vectors / np.sqrt(own.values)
                for i, x in zip(at, found):
                    whitened[i] = x
            made = [pa.array(n), pa.array([int(x) for x in deviation], pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*keep, "n", "deviation", "components"])

    schema = ", ".join([*(f"`{x}` {rows.schema[x].dataType.simpleString()}" for x in keep), "n bigint, deviation bigint, components array<double>"])
    return rows.select(*keep, vector).mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The farthest that the covariances of the whitened vectors' components are from 1 with themselves and 0 with others."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    both = [F.covar_pop(F.get("components", F.lit(i)), F.get("components", F.lit(j))) for i, j in pairs]
    found = whitened.groupBy("length").agg(*(x.alias(f"c{k}") for k, x in enumerate(both))).collect()
    return max((abs(x - (i == j)) for row in found for (i, j), x in zip(pairs, row[1:]) if x is not None), default=0.0)


def whiten(embeddings: DataFrame, components: int = 4, steps: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Components become whole numbers of ``steps`` to a unit. The covariance is that of the
    different vectors, copies counting once; ``n`` is their number, ``explained`` a component's share of
    the variance. Vectors that are null, empty or hold null or non-finite numbers are left out.
    Rows that repeat each have their result. Vectors of different lengths are
    whitened apart, an empty table gives an empty one, and components without variance have no row.
    """
    rows = embeddings.where(usable(F.col(vector))).select(F.col(key).alias("key"), whole_numbers(F.col(vector), steps).alias("vector"))
    different = reliable_checkpoint(rows.select("vector").distinct())
    model = fit(different, components)
    error = identity_error(project(different.withColumn("length", F.size("vector")), model), components)
    shares = {length: (x.values / x.trace).tolist() for length, x in model.items()}
    share = F.create_map(*(F.lit(y) for length, x in shares.items() for y in (length, x))) if shares else F.create_map().cast("map<int,array<double>>")
    found = project(rows.withColumn("length", F.size("vector")), model)
    each = found.select("key", "n", "deviation", "length", F.posexplode("components").alias("place", "whitened"))
    return each.select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(share[F.col("length")], F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )

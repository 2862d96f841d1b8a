"""Vectors in blocks of bounded size, so that sets of them meet in pairs of blocks that Spark deals out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def usable(vector: Column) -> Column:
    """True for a vector that has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(finite, F.lit(False))


def in_blocks(rows: DataFrame, group: list[str], key: str, size: int) -> DataFrame:
    """``group``, ``block`` and ``rows``: structs of the other columns, about ``size`` of them in a block.

    The rows of a group are dealt by the hash of ``key``, so that even a group with
    most of the table is split evenly.
    """
    many = rows.groupBy(*group).agg(F.ceil(F.count("*") / size).alias("__many"))
    block = F.pmod(F.xxhash64(key), F.col("__many")).alias("block")
    others = [x for x in rows.columns if x not in group]
    return rows.join(many, group).groupBy(*group, block).agg(F.collect_list(F.struct(*others)).alias("rows"))


def spread(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deals pairs of blocks, as many as ``keys`` has, to tasks of their own: few and heavy rows, which their bytes don't show."""
    return pairs.repartition(max(1, min(keys.count(), 10_000)))


def vectors(rows: pa.Scalar, name: str) -> np.ndarray:
    """The vectors in field ``name`` of a block's structs, as rows of numbers of double precision."""
    held = rows.values.field(name)
    return held.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(held), -1)


def numbers(rows: pa.Scalar, name: str) -> np.ndarray:
    return rows.values.field(name).to_numpy(zero_copy_only=False)

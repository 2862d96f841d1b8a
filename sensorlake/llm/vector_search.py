"""Exact search for the vectors of the greatest inner product, by a three-phase uniform threshold.

A score is the sum of the scores of slices of the components, each with a list of
its own. Blocks of queries meet blocks of rows, and each pair of blocks goes through
all phases at once. First every slice's best entries are gathered; the k-th best full
score among them is a safe cutoff. Then each slice gives the entries that reach its
equal share of the cutoff: whatever reaches the share in no slice can't reach the
cutoff. Last, the scores still missing for these entries are resolved and the best k
kept. The best of all blocks are among those of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sensorlake.llm.blocks import in_blocks, numbers, spread, usable, vectors

SLICES = 2
STRIP = 128  # queries whose scores are held at once


def whole_numbers(vector: Column, steps: int = 256) -> Column:
    """Each component as the whole number of ``steps`` of a unit below it; null for a vector with null or non-finite components."""
    return F.when(usable(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def best_of(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k greatest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(queries, queries) < k]


def search_slices(slices: list[np.ndarray], others: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query's place, row's place and score of each query's best k rows.

    ``slices`` have a line for each query and a column for each row; ``others`` is false
    where a row has the query's own id.
    """
    most = min(k + 1, len(ids))  # one more than k, as the query itself is often among them
    first = np.sort(np.concatenate([np.argpartition(x, -most, axis=1)[:, -most:] for x in slices], axis=1), axis=1)
    known = np.where(np.take_along_axis(others, first, axis=1), sum(np.take_along_axis(x, first, axis=1) for x in slices), -np.inf)
    known[:, 1:][first[:, 1:] == first[:, :-1]] = -np.inf  # in the lists of both slices
    cutoffs = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(known), -np.inf)
    query, row = np.nonzero(np.any([x >= cutoffs[:, None] / SLICES for x in slices], axis=0) & others)
    scores = sum(x[query, row] for x in slices)
    near = np.flatnonzero(scores >= cutoffs[query])
    best = near[best_of(query[near], scores[near], ids[row[near]], k)]
    return query[best], row[best], scores[best]


def search_pair(queries: pa.Scalar, rows: pa.Scalar, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query, id and score of each query's best k rows in a pair of blocks."""
    ids, own = numbers(rows, "id"), numbers(queries, "id")
    asked, held = (np.array_split(vectors(x, "vector"), SLICES, axis=1) for x in (queries, rows))
    for start in range(0, len(own), STRIP):
        strip = slice(start, start + STRIP)
        query, row, score = search_slices([a[strip] @ b.T for a, b in zip(asked, held)], ids != own[strip, None], ids, k)
        yield own[strip][query], ids[row], score


def meet(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    keys = queries.select("length", F.col("block").alias("q")).join(rows.select("length", F.col("block").alias("r")), "length")
    pairs = keys.join(queries.select("length", F.col("block").alias("q"), F.col("rows").alias("queries")), ["length", "q"]).join(
        rows.select("length", F.col("block").alias("r"), "rows"), ["length", "r"]
    )

    def run(batches):
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                query, found, score = (np.concatenate(x) for x in zip(*search_pair(a, b, k)))
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(found, pa.int64()), pa.array(score, pa.float64())], names=["query_id", "id", "score"])

    return spread(pairs.select("queries", "rows"), keys).mapInArrow(run, "query_id bigint, id bigint, score double")


def top_scores(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(queries: DataFrame, rows: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector", size: int = 2048) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score`` of the k rows of the greatest inner product with each query.

    Ties go to the smaller id, and rows with the query's own id don't count. Vectors
    that are null, empty or hold null or non-finite components take no part, and only
    vectors of equal length are compared. A query without such a row has no result.
    Scores are exact while whole numbers stay below 2^53.
    """
    rows, queries = (
        x.where(usable(F.col(vector))).select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("length")) for x in (rows, queries)
    )
    query_blocks, row_blocks = (in_blocks(x, ["length"], "id", n).persist() for x, n in ((queries, size // 2), (rows, size)))
    found = top_scores(meet(query_blocks, row_blocks, k), k)
    return found.select("query_id", "rank", F.col("id").alias(key), F.col("score").cast("bigint").alias("score"))

"""Ranking, top-k and positions that stay distributed when groups are skewed.

* :func:`top_k_per_group` uses ``row_number`` with a rank filter; Spark plans
  it with a partial ``WindowGroupLimit`` before the shuffle, so each map task
  sends at most k rows per group however large the group is.
* :func:`global_rank` numbers all rows 1..n in a total order without moving
  them into one task: a range-partitioned sort, per-partition row counts and
  a prefix sum over those counts (one row per partition).
* :func:`positions_within_groups` numbers rows within groups when only a
  class order matters (for example "all low-fuel vehicles first"), splitting
  every group into salted sub-blocks so no group has to fit one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import reliable_checkpoint


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order_cols: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in the total order given by ``order_cols``.

    The sort is range-partitioned across the cluster. Each row's position
    inside its sorted partition comes from ``monotonically_increasing_id``;
    the sorted result is checkpointed so that positions are fixed before
    partition sizes are counted. The prefix sum runs over one row per
    partition, which is bounded by the partition count, not the data.
    """
    ordered = df.orderBy(*order_cols).withColumn("_row_id", F.monotonically_increasing_id())
    frozen = reliable_checkpoint(ordered)
    part = F.shiftright(F.col("_row_id"), 33)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = frozen.groupBy(part.alias("_part")).agg((F.max(local) + 1).alias("_size"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_start"),
    )
    ranked = frozen.join(F.broadcast(starts), part == F.col("_part"))
    return ranked.withColumn(rank_col, (F.col("_start") + local + 1).cast("bigint")).drop(
        "_row_id", "_part", "_start"
    )


def rank_within(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Rank 1..n within each value of ``group_col`` without a per-group window.

    A global rank ordered by the group first, minus the group's first global
    rank. Used where the groups are few and large (for example the topics a
    query names), so the table of first ranks is broadcast.
    """
    ranked = global_rank(df, [F.col(group_col).asc_nulls_first(), *order_cols], "_grank")
    firsts = ranked.groupBy(group_col).agg(F.min("_grank").alias("_first"))
    return (
        ranked.join(F.broadcast(firsts), group_col)
        .withColumn(rank_col, F.col("_grank") - F.col("_first") + 1)
        .drop("_grank", "_first")
    )


def positions_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    class_order: Column,
    tie_cols: Sequence[str],
    position_col: str = "position",
    buckets: int = 16,
) -> DataFrame:
    """Positions 1..n within each group, every row of a lower class first.

    ``class_order`` is a small integer; rows with a smaller value come first.
    Inside a class the order is by salted sub-block, then ``tie_cols``.
    Sub-block sizes are aggregated (map-side combined) and turned into
    starting offsets with a window over at most ``classes * buckets`` rows
    per group.
    """
    salted = df.withColumn("_class", class_order).withColumn(
        "_salt", F.pmod(F.xxhash64(*tie_cols), F.lit(buckets))
    )
    block = [*group_cols, "_class", "_salt"]
    local = salted.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*block).orderBy(*tie_cols))
    )
    sizes = salted.groupBy(*block).agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(*group_cols)
                .orderBy("_class", "_salt")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_size")
    return (
        local.join(starts, block)
        .withColumn(position_col, (F.col("_start") + F.col("_local")).cast("int"))
        .drop("_class", "_salt", "_local", "_start")
    )

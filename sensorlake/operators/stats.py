"""Statistics over readings: descriptive statistics, correlations, running totals.

All aggregates are ordinary Spark aggregates with map-side partial
aggregation, so a hot group (one device sending a third of the data) is
combined on every executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date


def to_long(df: DataFrame, id_cols: Sequence[str], readings: Sequence[str]) -> DataFrame:
    """One row per id and reading name: ``reading`` and ``value``."""
    return df.unpivot(list(id_cols), list(readings), "reading", "value")


def map_to_long(df: DataFrame, id_cols: Sequence[str], map_col: str) -> DataFrame:
    """Explode a map of readings into ``reading`` and ``value`` rows."""
    return df.select(*id_cols, F.explode(F.col(map_col)).alias("reading", "value"))


def describe(df: DataFrame, group_cols: Sequence[str], value: str = "value") -> DataFrame:
    """n, mean, sample standard deviation, min and max of non-null values per group.

    stddev is null when n < 2; mean, min and max are null when n = 0.
    """
    v = F.col(value)
    return df.groupBy(*group_cols).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both values are non-null.

    Null when fewer than two pairs remain or either side is constant; plain
    ``corr`` would divide by zero there.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when(
        (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)
    )


def pair_correlations(
    df: DataFrame, group_cols: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """n and Pearson correlation for each group and named pair ``'a~b'``."""
    stacked = df.select(
        *group_cols,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f"{a}~{b}").alias("pair"),
                        F.col(a).cast("double").alias("x"),
                        F.col(b).cast("double").alias("y"),
                    )
                    for a, b in pairs
                ]
            )
        ).alias("p"),
    ).select(*group_cols, "p.pair", "p.x", "p.y")
    return stacked.groupBy(*group_cols, "pair").agg(
        F.regr_count(F.col("y"), F.col("x")).alias("n"),
        pearson(F.col("x"), F.col("y")).alias("corr"),
    )


def running_aggregate(
    df: DataFrame,
    order_col: str,
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
    bucket_seconds: int = 86_400,
    prefix: str = "running_",
) -> DataFrame:
    """Running sums and maxima over rows ordered by the timestamp ``order_col``.

    ``df`` holds one row per ordered key (for example per batch). The prefix
    is computed in two levels so no single task sees every row: totals per
    time bucket (a day by default) are accumulated over the few bucket rows,
    then each bucket's rows are accumulated in their own window partition
    and offset by the buckets before it.
    """
    bucket = F.floor(F.unix_micros(F.col(order_col)) / F.lit(bucket_seconds * 1_000_000))
    with_bucket = df.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_totals = with_bucket.groupBy("_bucket").agg(
        *[F.sum(c).alias(f"_bt_{c}") for c in sums],
        *[F.max(c).alias(f"_bm_{c}") for c in maxes],
    )
    offsets = bucket_totals.select(
        "_bucket",
        *[F.sum(f"_bt_{c}").over(before).alias(f"_off_{c}") for c in sums],
        *[F.max(f"_bm_{c}").over(before).alias(f"_offm_{c}") for c in maxes],
    )
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = with_bucket.join(offsets, "_bucket")
    for c in sums:
        here = F.sum(c).over(inside)
        before_here = F.col(f"_off_{c}")
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(
                before_here.isNotNull() | here.isNotNull(),
                F.coalesce(before_here, F.lit(0)) + F.coalesce(here, F.lit(0)),
            ),
        )
    for c in maxes:
        out = out.withColumn(
            f"{prefix}{c}", F.greatest(F.col(f"_offm_{c}"), F.max(c).over(inside))
        )
    drop = ["_bucket", *[f"_off_{c}" for c in sums], *[f"_offm_{c}" for c in maxes]]
    return out.drop(*drop)


def daily_trend(readings: DataFrame, keys: Sequence[str], time: str, value: str = "value") -> DataFrame:
    """n, days, first and last day, and the least-squares slope of the daily mean per calendar day.

    Readings are averaged per UTC day first, so that every day weighs the same and a
    key with very many readings is down to one row a day. The slope is null for less
    than two days, and 0 when below 1e-9 in size.
    """
    daily = readings.where(F.col(value).isNotNull()).groupBy(*keys, utc_date(F.col(time)).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean")
    )
    slope = F.regr_slope("mean", F.unix_date("day"))
    return daily.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.when(F.count(F.lit(1)) > 1, F.when(F.abs(slope) < 1e-9, 0.0).otherwise(slope)).alias("slope"),
    )

"""Hourly load of each customer from raw meter rows: gap-free series and day-ahead forecasts.

Rows are first reduced to one per customer and hour, so that what follows grows with
the time on record and not with how often an hour was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.meter import validated

LONGEST_GAP = 24


def hourly_load(rows: DataFrame) -> DataFrame:
    """``customer_id``, ``day``, ``hour`` and ``kw``: the mean of the hour's different valid readings."""
    valid = validated(rows).where(F.col("_valid") & (F.abs("_kw") < float("inf")))
    readings = valid.select(F.col("_customer").alias("customer_id"), F.col("_day").alias("day"), F.col("_hour").alias("hour"), F.col("_kw").alias("kw")).distinct()
    return readings.groupBy("customer_id", "day", "hour").agg(F.avg("kw").alias("kw"))


def load_series(rows: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """Hourly load with gaps of up to ``longest_gap`` hours filled on a straight line and marked ``estimated``."""
    place = F.unix_date("day") * 24 + F.col("hour") - 1
    order = Window.partitionBy("customer_id").orderBy("place")
    read = hourly_load(rows).withColumn("place", place)
    ahead = read.withColumn("next", F.lead("place").over(order)).withColumn("next_kw", F.lead("kw").over(order))
    missing = F.col("next") - F.col("place") - 1
    filled = F.when(missing.between(1, longest_gap), F.sequence("place", F.col("next") - 1)).otherwise(F.array("place"))
    hours = ahead.select("customer_id", "place", "kw", "next", "next_kw", F.explode(filled).alias("at"))
    step = (F.col("at") - F.col("place")) / (F.col("next") - F.col("place"))
    estimated = F.col("at") > F.col("place")
    return hours.select(
        "customer_id",
        F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int")).alias("day"),
        (F.pmod("at", F.lit(24)) + 1).cast("int").alias("hour"),
        F.when(estimated, F.col("kw") + (F.col("next_kw") - F.col("kw")) * step).otherwise(F.col("kw")).alias("kw"),
        estimated.alias("estimated"),
    )


def load_forecast(rows: DataFrame, memory_days: float = 7.0) -> DataFrame:
    """Forecasts of each hour of a customer's last day on record and of the day after, from the days before them.

    An hour is forecast as the mean of that hour on earlier days, of which those
    ``memory_days`` longer ago count a third as much; an hour without an earlier reading as the mean of
    all hours, weighed alike. ``forecast`` is null for a customer without earlier days, ``kw`` is
    null where the hour wasn't read.
    """
    read = hourly_load(rows)
    last = read.groupBy("customer_id").agg(F.max("day").alias("last"))
    days = last.select("customer_id", F.explode(F.array("last", F.date_add("last", 1))).alias("target"))
    earlier = read.join(days, "customer_id").where("day < target").withColumn("weight", F.exp(F.date_diff("day", "target") / memory_days))
    sums = [F.sum(F.col("weight") * F.col("kw")).alias("total"), F.sum("weight").alias("weight")]
    by_hour = earlier.groupBy("customer_id", "target", "hour").agg(*sums)
    whole_day = by_hour.groupBy("customer_id", "target").agg((F.sum("total") / F.sum("weight")).alias("mean"))
    hours = days.join(whole_day, ["customer_id", "target"], "left").withColumn("hour", F.explode(F.sequence(F.lit(1), F.lit(24))))
    found = hours.join(by_hour, ["customer_id", "target", "hour"], "left").withColumnRenamed("target", "day").join(read, ["customer_id", "day", "hour"], "left")
    return found.select("customer_id", "day", "hour", "kw", F.coalesce(F.col("total") / F.col("weight"), "mean").alias("forecast"))


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """How far the forecasts of known hours are off: their number, the mean error, and its share of the mean load."""
    error = F.abs(F.col("forecast") - F.col("kw"))
    known = forecast.where("kw is not null and forecast is not null")
    return known.agg(F.count("*").alias("hours"), F.avg(error).alias("mean_error"), (F.sum(error) / F.sum("kw")).alias("share"))

"""The temperature monitor: per-batch statistics of reassembled temperature messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.json import reading
from sensorlake.functions.times import batch_start as batch_of
from sensorlake.operators.reassembly import reassemble
from sensorlake.operators.stats import running_aggregate

# The monitor's search value, alert threshold and running-peak seed.
SEARCH_VALUE = 100.0
THRESHOLD = 85.0
INITIAL_PEAK = 0.0


def batch_readings(messages: DataFrame, seconds: int = 2) -> DataFrame:
    """Per batch: reading count, peak, readings equal to the search value and above the threshold.

    ``messages`` has ``first_time`` (broker time of the message's first
    line) and ``message`` (JSON text).
    """
    value = reading(F.parse_json(F.col("message")), "$.payload.data.temperature")
    rows = messages.select(
        batch_of(F.col("first_time"), seconds).alias("batch_start"), value.alias("temperature")
    ).filter(F.col("temperature").isNotNull())
    return rows.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("batch_peak"),
        F.count(F.when(F.col("temperature") == F.lit(SEARCH_VALUE), F.lit(1))).alias("equal_100"),
        F.count(F.when(F.col("temperature") > F.lit(THRESHOLD), F.lit(1))).alias("above_85"),
    )


def monitor_batches(lines: DataFrame, seconds: int = 2, initial: float = INITIAL_PEAK) -> DataFrame:
    """Per batch of line-fragmented temperature documents, with the running peak."""
    batches = batch_readings(reassemble(lines), seconds)
    running = running_aggregate(batches, "batch_start", maxes=["batch_peak"])
    return running.select(
        "batch_start",
        "readings",
        "batch_peak",
        F.greatest(F.col("running_batch_peak"), F.lit(initial)).alias("running_peak"),
        "equal_100",
        "above_85",
    )

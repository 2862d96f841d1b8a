"""Raw text lines of the broker feed: search, strip, route and extract values.

These jobs treat each record as one line of text and never parse JSON, as
the line-oriented producers require: a record can hold a single field of a
pretty-printed document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.text import (
    has_key,
    number_after_key,
    number_text,
    strip_white_space,
    text_after_key,
)
from sensorlake.functions.times import batch_start as batch_of
from sensorlake.operators.messages import RECORD_KEY, distinct_records, for_topics
from sensorlake.operators.ranking import rank_within
from sensorlake.operators.stats import running_aggregate

# Metric key carried by each meter feed topic.
METER_FEED_KEYS = {"power": "Power", "temperature_f": "Temperature", "humidity_pct": "Humidity"}


def text_lines(records: DataFrame, topics=None) -> DataFrame:
    """Distinct records of some topics with their value as UTF-8 ``line``."""
    picked = for_topics(records, topics).select(*RECORD_KEY, "timestamp", "value")
    return distinct_records(picked).select(
        *RECORD_KEY, "timestamp", F.col("value").cast("string").alias("line")
    )


def search_lines(records: DataFrame, pattern: str = "temperature") -> DataFrame:
    """Lines containing ``pattern`` anywhere, case-sensitive (a plain substring test)."""
    return (
        text_lines(records)
        .filter(F.contains(F.col("line"), F.lit(pattern)))
        .select(*RECORD_KEY, "line")
    )


def strip_whitespace(records: DataFrame) -> DataFrame:
    """Each distinct line with every white-space character removed."""
    return text_lines(records).select(*RECORD_KEY, strip_white_space(F.col("line")).alias("stripped"))


def route_metrics(
    records: DataFrame, topic: str = "temperature", keys: Sequence[str] = ("temperature", "humidity")
) -> DataFrame:
    """Route each line to the first metric whose quoted key it holds; drop the rest."""
    lines = text_lines(records, topic)
    metric = None
    value = None
    for key in keys:
        hit = has_key(F.col("line"), key)
        metric = F.when(hit, F.lit(key)) if metric is None else metric.when(hit, F.lit(key))
        found = number_after_key(F.col("line"), key)
        value = F.when(hit, found) if value is None else value.when(hit, found)
    return (
        lines.select("partition", "offset", "line", metric.alias("metric"), value.alias("value"))
        .filter(F.col("metric").isNotNull())
    )


def meter_feed_values(records: DataFrame, keys: dict[str, str] | None = None) -> DataFrame:
    """Lines of the meter feeds that hold their metric key, with the value text and number."""
    keys = keys or METER_FEED_KEYS
    lines = text_lines(records, list(keys))
    # One branch per key keeps every regex a literal, so each is compiled once.
    value_text = None
    for topic, key in keys.items():
        here = F.col("topic") == topic
        extracted = text_after_key(F.col("line"), key)
        value_text = F.when(here, extracted) if value_text is None else value_text.when(here, extracted)
    return (
        lines.withColumn("value_text", value_text)
        .filter(F.col("value_text").isNotNull())
        .withColumn("value", number_text(F.col("value_text")))
    )


def extract_metric(records: DataFrame) -> DataFrame:
    """Each meter-feed line holding its quoted key, with the value as text and number."""
    return meter_feed_values(records).select(*RECORD_KEY, "value_text", "value")


def sort_values(records: DataFrame) -> DataFrame:
    """Meter feed values ranked per topic as numbers and, as text, by code point."""
    values = meter_feed_values(records).select(*RECORD_KEY, "value_text", "value")
    ties = [F.col("partition").asc(), F.col("offset").asc()]
    numeric = rank_within(values, "topic", [F.col("value").asc_nulls_last(), *ties], "numeric_rank")
    lexical = rank_within(
        values.select(*RECORD_KEY, "value_text"),
        "topic",
        [F.col("value_text").asc_nulls_last(), *ties],
        "lexical_rank",
    ).select(*RECORD_KEY, "lexical_rank")
    return numeric.join(lexical, RECORD_KEY).select(
        *RECORD_KEY, "value_text", "value", "numeric_rank", "lexical_rank"
    )


def meter_report(records: DataFrame, keys: dict[str, str] | None = None, seconds: int = 2) -> DataFrame:
    """Per feed topic and batch: matching values ranked ascending, with the batch's count.

    White space is removed from each line first, so ``"Power" : 1`` and
    ``"Power":1`` both match. A batch is bounded by the trigger interval, so
    ranking inside it is a window over one batch.
    """
    keys = keys or METER_FEED_KEYS
    lines = text_lines(records, list(keys)).withColumn("stripped", strip_white_space(F.col("line")))
    value_text = None
    for topic, key in keys.items():
        here = (F.col("topic") == topic) & F.contains(F.col("stripped"), F.lit(f'"{key}":'))
        after = F.regexp_extract(F.col("stripped"), '"' + key + '":([^,]*)', 1)
        value_text = F.when(here, after) if value_text is None else value_text.when(here, after)
    matched = (
        lines.withColumn("value_text", value_text)
        .filter(F.col("value_text").isNotNull())
        .withColumn("value", number_text(F.col("value_text")))
        .withColumn("batch_start", batch_of(F.col("timestamp"), seconds))
    )
    batch = Window.partitionBy("topic", "batch_start")
    ordered = batch.orderBy(F.col("value").asc_nulls_last(), "partition", "offset")
    return matched.select(
        "topic",
        "batch_start",
        F.row_number().over(ordered).cast("int").alias("rank"),
        "value",
        "value_text",
        F.count(F.lit(1)).over(batch).alias("batch_values"),
    )


def temperature_average(records: DataFrame, topic: str = "temperature", key: str = "temperature", seconds: int = 2) -> DataFrame:
    """Running count, sum and mean of the values found in raw lines, after each batch."""
    lines = text_lines(records, topic).withColumn("value", number_after_key(F.col("line"), key))
    batches = lines.groupBy(batch_of(F.col("timestamp"), seconds).alias("batch_start")).agg(
        F.count("value").alias("batch_values"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("batch_sum"),
    )
    running = running_aggregate(batches, "batch_start", sums=["batch_values", "batch_sum"])
    return running.select(
        "batch_start",
        "batch_values",
        F.col("running_batch_values").cast("bigint").alias("running_count"),
        F.col("running_batch_sum").alias("running_sum"),
        F.when(
            F.col("running_batch_values") > 0,
            F.col("running_batch_sum") / F.col("running_batch_values"),
        ).alias("running_mean"),
    )

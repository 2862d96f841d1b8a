"""Meter message feeds as JSON Lines, one folder per customer and metric.

The layout ``customer_id=<id>/metric=<name>/part-*.txt`` lets a reader of
one customer's power feed prune every other folder. Each line is one
complete JSON message. The feeds of all metrics can be joined back into hours.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.json import field_text, reading
from sensorlake.functions.times import hour_start, parse_event_time
from sensorlake.operators.messages import for_topics
from sensorlake.operators.meter import invalid_meter_rows, meter_feed_messages
from sensorlake.operators.reassembly import reassemble
from sensorlake.sources.tables import read_meter_csv

FEED_SCHEMA = "value string, customer_id string, metric string"

# On a local disk, feeds are written without a checksum file beside each file. Without its native
# library Hadoop starts four processes to set the permissions of the two, else one, which takes
# longer than writing a small feed. Other file systems are unaffected.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

# Metric and column of the readings of each meter topic.
METER_FEEDS = {"power": ("Power", "kw"), "temperature_f": ("Temperature", "temperature"), "humidity_pct": ("Humidity", "humidity")}


def write_feed(messages: DataFrame, path: str) -> None:
    """Write ``message`` text partitioned by customer and metric.

    Partitions present in ``messages`` are replaced and others are left
    alone, so writing the same rows again gives the same feed. Rows are gathered by
    customer first, which leaves one file in most folders; Spark splits the largest
    customers over several tasks by their size. A new feed has nothing to replace, so
    its customers' folders are moved into place whole, not one partition after another.
    """
    writer = (
        messages.select("message", "customer_id", "metric")
        .hint("rebalance", "customer_id")
        .write.partitionBy("customer_id", "metric")
        .options(**PLAIN_LOCAL_FILES)
    )
    try:
        writer.mode("error").text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a written feed back into customer, metric, event time, value and message."""
    lines = spark.read.schema(FEED_SCHEMA).text(path)
    parsed = F.parse_json(F.col("value"))
    return lines.select(
        "customer_id",
        "metric",
        F.variant_get(parsed, "$.eventTime", "string").alias("event_time"),
        F.element_at(
            F.variant_get(parsed, "$.payload.data", "map<string,double>"), F.col("metric")
        ).alias("value"),
        F.col("value").alias("message"),
    )


def convert_meter_csv(rows: DataFrame, feed_path: str, invalid_path: str) -> None:
    """Turn meter CSV rows into JSON Lines feeds, keeping invalid rows aside.

    Header rows are dropped wherever they occur; invalid rows are written
    with their raw cells to ``invalid_path``; valid readings become
    messages written per customer and metric under ``feed_path``.
    """
    write_feed(meter_feed_messages(rows), feed_path)
    invalid_meter_rows(rows).write.mode("overwrite").parquet(invalid_path)


def feed_report(feed: DataFrame) -> DataFrame:
    """What a written feed (see :func:`read_feed`) holds: messages, first and last time, and total per customer and metric."""
    return feed.groupBy("customer_id", "metric").agg(
        F.count(F.lit(1)).alias("messages"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.sum("value").alias("total")
    )


def convert_meter_files(spark: SparkSession, files: str, feed_path: str, invalid_path: str) -> DataFrame:
    """Convert meter CSV files into feeds and report what the feeds hold, read back from them."""
    convert_meter_csv(read_meter_csv(spark, files), feed_path, invalid_path)
    return feed_report(read_feed(spark, feed_path))


def meter_hours(lines: DataFrame, feeds: dict[str, tuple[str, str]] = METER_FEEDS) -> DataFrame:
    """The separate meter feeds, sent a line at a time, as one row per customer and hour.

    ``feeds`` names each topic's metric and its column. An hour found in any feed has
    its row; of several readings for one hour in a feed, the one sent last counts. The
    whole join is one aggregate, which combines before the shuffle.
    """
    whole = reassemble(for_topics(lines, list(feeds))).withColumn("msg", F.parse_json("message"))
    value = F.coalesce(*(F.when(F.col("topic") == topic, reading("msg", f"$.payload.data.{metric}")) for topic, (metric, _) in feeds.items()))
    rows = whole.select(
        "topic",
        field_text("msg", "$.customerID").alias("customer_id"),
        hour_start(parse_event_time(field_text("msg", "$.eventTime"))).alias("hour_start"),
        value.alias("value"),
        F.struct("first_time", "partition", "first_offset", "msg_index").alias("sent"),
    ).dropna(subset=["customer_id", "hour_start", "value"])
    last = [F.max_by("value", F.when(F.col("topic") == topic, F.col("sent"))).alias(column) for topic, (_, column) in feeds.items()]
    return rows.groupBy("customer_id", "hour_start").agg(*last)

"""Stored-table queries over the line-at-a-time feeds (``line_records``).

Each function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import feeds
from sensorlake.operators import lines as line_ops
from sensorlake.operators.reassembly import reassemble, unassembled_fragments
from sensorlake.operators.temperature_monitor import monitor_batches
from sensorlake.sources.tables import read_table

TABLE = "line_records"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def search_lines(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.lines.search_lines`."""
    return line_ops.search_lines(_lines(spark, folder))


def strip_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.lines.strip_whitespace`."""
    return line_ops.strip_whitespace(_lines(spark, folder))


def route_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.lines.route_metrics`."""
    return line_ops.route_metrics(_lines(spark, folder))


def extract_metric(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.lines.extract_metric`."""
    return line_ops.extract_metric(_lines(spark, folder))


def sort_values(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.lines.sort_values`."""
    return line_ops.sort_values(_lines(spark, folder))


def meter_report(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.lines.meter_report`."""
    return line_ops.meter_report(_lines(spark, folder))


def temperature_average(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.lines.temperature_average`."""
    return line_ops.temperature_average(_lines(spark, folder))


def reassemble_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Whole messages rebuilt from the stored line fragments of every topic."""
    return reassemble(_lines(spark, folder)).select(
        "topic", "partition", "first_offset", "msg_index", "last_offset", "lines", "message"
    )


def unassembled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines that belong to no whole message, with their offsets."""
    return unassembled_fragments(_lines(spark, folder))


def temperature_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.temperature_monitor.monitor_batches`."""
    return monitor_batches(_lines(spark, folder).filter(F.col("topic") == "temperature"))


def rejoin_meter_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.feeds.meter_hours`."""
    return feeds.meter_hours(read_table(spark, folder, TABLE))

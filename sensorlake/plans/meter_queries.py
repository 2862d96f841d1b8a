"""Stored-table queries over the smart-meter CSV rows (``meter_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import load, meter
from sensorlake.sources.tables import read_table

TABLE = "meter_rows"


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def meter_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.meter.meter_csv_scan`."""
    return meter.meter_csv_scan(_rows(spark, folder))


def meter_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.meter.meter_unpivot`."""
    return meter.meter_unpivot(_rows(spark, folder))


def meter_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.meter.meter_event_time`."""
    return meter.meter_event_time(_rows(spark, folder))


def meter_feed_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.meter.meter_feed_messages`."""
    return meter.meter_feed_messages(_rows(spark, folder))


def meter_row_quality(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.meter.meter_row_quality`."""
    return meter.meter_row_quality(_rows(spark, folder))


def meter_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.meter.meter_daily_load`."""
    return meter.meter_daily_load(_rows(spark, folder))


def invalid_meter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that :func:`meter_row_quality` counts as invalid, with their raw cells."""
    return meter.invalid_meter_rows(_rows(spark, folder), needs_power=True)


def meter_load_series(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.load.load_series`."""
    return load.load_series(_rows(spark, folder))


def meter_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.load.load_forecast`; the accuracy on the last known day is printed."""
    forecast = load.load_forecast(_rows(spark, folder))
    report = load.forecast_accuracy(forecast).first()
    if report.hours:
        print(f"forecast of {report.hours} known hours: off by {report.mean_error:.3f} kW on average, {report.share:.1%} of the load")
    return forecast

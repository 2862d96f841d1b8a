"""Device health checks: alerts, per-device health and status changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.json import field_text, string_field
from sensorlake.functions.times import parse_event_time
from sensorlake.operators.messages import event_time, messages

MSG = "msg"

# Alert text of the health-check job; the event time goes between the two parts.
ALERT_PREFIX = "Alexa Alert: The system is currently not healthy  at "
ALERT_SUFFIX = " time"
UNHEALTHY = "false"


def alert_text(event_time: Column) -> Column:
    """The alert line for an unhealthy check; a null event time prints as empty text."""
    return F.concat(F.lit(ALERT_PREFIX), F.coalesce(event_time, F.lit("")), F.lit(ALERT_SUFFIX))


def health_checks(records: DataFrame, topic: str = "health", **extra: Column) -> DataFrame:
    return messages(
        records,
        topic,
        device_id=field_text(MSG, "$.deviceId"),
        message_id=field_text(MSG, "$.messageId"),
        event_time=field_text(MSG, "$.eventTime"),
        status=field_text(MSG, "$.payload.isHealthy"),
        status_text=string_field(MSG, "$.payload.isHealthy"),
        **extra,
    )


def unhealthy(status: Column) -> Column:
    """Unhealthy only when the status text is exactly 'false'."""
    return F.coalesce(status == F.lit(UNHEALTHY), F.lit(False))


def health_alerts(records: DataFrame, topic: str = "health") -> DataFrame:
    """One alert line per unhealthy health-check message."""
    return (
        health_checks(records, topic)
        .filter(unhealthy(F.col("status_text")))
        .select(
            "partition",
            "offset",
            "msg_index",
            "device_id",
            "message_id",
            "event_time",
            alert_text(F.col("event_time")).alias("alert"),
        )
    )


def unhealthy_devices(records: DataFrame, topic: str = "health") -> DataFrame:
    """Per device with an unhealthy check: checks, unhealthy checks and the last one's time."""
    checks = health_checks(records, topic).filter(F.col("device_id").isNotNull())
    bad = unhealthy(F.col("status_text"))
    return (
        checks.groupBy(F.col("device_id").alias("device"))
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count(F.when(bad, F.lit(1))).alias("unhealthy"),
            F.max(F.when(bad, parse_event_time(F.col("event_time")))).alias("last_unhealthy"),
        )
        .filter(F.col("unhealthy") > 0)
    )


def health_transitions(records: DataFrame, topic: str = "health", bucket_seconds: int = 60) -> DataFrame:
    """Each change of a device's reported status, in event-time order.

    A device's checks are ordered by event time (invalid times first), then
    broker time, partition, offset and element. To keep a busy device from
    landing in one task, the order is cut into event-time buckets (a minute
    by default, so a bucket stays small however much one device sends):
    changes inside a bucket come from ``lag`` over that bucket only, and the
    first check of a bucket is compared with the last check of the device's
    previous non-empty bucket, found from one summary row per device and
    bucket. Those summary rows grow with the time span, not the data.
    """
    checks = (
        health_checks(records, topic, time=event_time(MSG))
        .filter(F.col("device_id").isNotNull() & F.col("status").isNotNull())
        .withColumn("_et", F.col("time"))
    )
    bucket = F.coalesce(
        F.floor(F.unix_micros(F.col("_et")) / F.lit(bucket_seconds * 1_000_000)),
        F.lit(-(2**62)).cast("bigint"),
    )
    order = [
        F.col("_et").asc_nulls_first(),
        F.col("timestamp"),
        F.col("partition"),
        F.col("offset"),
        F.col("msg_index"),
    ]
    keyed = checks.withColumn("_bucket", bucket)
    inside = Window.partitionBy("device_id", "_bucket").orderBy(*order)
    with_prev = keyed.withColumn("_prev", F.lag("status").over(inside))
    order_key = F.struct(
        F.col("_et").isNotNull(), F.col("_et"), F.col("timestamp"), F.col("partition"),
        F.col("offset"), F.col("msg_index"),
    )
    last_per_bucket = keyed.groupBy("device_id", "_bucket").agg(
        F.max_by("status", order_key).alias("_last")
    )
    carried = last_per_bucket.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy("device_id").orderBy("_bucket"))
    ).drop("_last")
    joined = with_prev.join(carried, ["device_id", "_bucket"])
    previous = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.filter(previous.isNotNull() & (previous != F.col("status"))).select(
        F.col("device_id").alias("device"),
        "partition",
        "offset",
        "msg_index",
        F.col("_et").alias("event_time"),
        previous.alias("from_status"),
        F.col("status").alias("to_status"),
    )

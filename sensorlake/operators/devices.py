"""Per-device and per-record views of the broker feed.

Hot devices are expected (one device can send a large share of all
messages), so per-device results use aggregates that combine map-side
(``count``, ``min``, ``max``, ``max_by``, sketches) or windows over
device-and-time buckets rather than over a whole device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.json import numeric_fields
from sensorlake.functions.times import parse_event_time, utc_date
from sensorlake.operators.messages import (
    MESSAGE_KEY,
    RECORD_KEY,
    device_id,
    distinct_records,
    event_time,
    event_time_text,
    messages,
)
from sensorlake.functions.times import batch_start as batch_of

MSG = "msg"


def readings_object(msg: Column | str = MSG, topic: Column | str = "topic") -> Column:
    """The object holding a message's readings: ``payload`` for health checks, else ``payload.data``."""
    topic = F.col(topic) if isinstance(topic, str) else topic
    return F.when(topic == "health", F.variant_get(msg, "$.payload", "variant")).otherwise(
        F.variant_get(msg, "$.payload.data", "variant")
    )


def ingest_rows(records: DataFrame) -> DataFrame:
    """Typed message rows of every topic: device, event time, format and numeric readings."""
    return messages(
        records,
        None,
        device_id=device_id(),
        event_time_text=event_time_text(MSG),
        format=F.try_variant_get(MSG, "$.payload.format", "string"),
        readings=numeric_fields(readings_object()),
    ).select(
        *MESSAGE_KEY,
        F.col("timestamp").alias("broker_time"),
        "device_id",
        "event_time_text",
        parse_event_time(F.col("event_time_text")).alias("event_time"),
        "format",
        "readings",
    )


def device_messages(records: DataFrame, **extra: Column) -> DataFrame:
    return messages(records, None, device_id=device_id(), **extra)


def top_devices(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices that sent the most messages (ties by device id)."""
    counts = (
        device_messages(records)
        .filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    w = Window.orderBy(F.col("messages").desc(), F.col("device_id").asc())
    return (
        counts.orderBy(F.col("messages").desc(), F.col("device_id").asc())
        .limit(k)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("rank", "device_id", "messages")
    )


def device_activity_summary(records: DataFrame) -> DataFrame:
    """Per device and topic: messages and first and last times by broker and by event time."""
    msgs = device_messages(records, event_time=event_time(MSG)).filter(
        F.col("device_id").isNotNull()
    )
    return msgs.groupBy("device_id", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def approx_distinct_devices(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per topic and UTC day of broker time.

    An HLL sketch per group (relative error about 1.04 / sqrt(2^lg_config_k)),
    merged map-side; small counts are held exactly in the sketch's list mode.
    A letter goes before each id, as sketches leave empty text out.
    """
    msgs = device_messages(records).withColumn("day", utc_date(F.col("timestamp")))
    return msgs.groupBy("topic", "day").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("d"), "device_id"), lg_config_k)), F.lit(0)
        ).cast("bigint").alias("devices")
    )


def device_silence_gaps(records: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per device, the longest silence between consecutive distinct event times.

    Event times are cut into buckets (a minute by default, so a bucket stays
    small however much one device sends). Gaps inside a bucket come from
    ``lag`` over that bucket; the gap across buckets is the distance from a
    bucket's first time to the previous non-empty bucket's last time, from
    one summary row per device and bucket.
    """
    msgs = device_messages(records, event_time=event_time(MSG)).filter(
        F.col("device_id").isNotNull()
    )
    devices = msgs.groupBy("device_id").agg(F.count(F.lit(1)).alias("_messages")).drop("_messages")
    times = msgs.filter(F.col("event_time").isNotNull()).select("device_id", "event_time").distinct()
    micros = F.unix_micros(F.col("event_time"))
    times = times.withColumn("_bucket", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    inside = Window.partitionBy("device_id", "_bucket").orderBy("event_time")
    gaps_inside = (
        times.withColumn("gap_start", F.lag("event_time").over(inside))
        .filter(F.col("gap_start").isNotNull())
        .select("device_id", "gap_start", F.col("event_time").alias("gap_end"))
    )
    summary = times.groupBy("device_id", "_bucket").agg(
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    across = (
        summary.withColumn(
            "gap_start",
            F.lag("_last").over(Window.partitionBy("device_id").orderBy("_bucket")),
        )
        .filter(F.col("gap_start").isNotNull())
        .select("device_id", "gap_start", F.col("_first").alias("gap_end"))
    )
    gaps = gaps_inside.unionByName(across).withColumn(
        "_seconds", (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    )
    longest = gaps.groupBy("device_id").agg(
        F.max_by(
            F.struct("_seconds", "gap_start", "gap_end"),
            F.struct(F.col("_seconds"), (-F.unix_micros("gap_start")).alias("_earlier")),
        ).alias("g")
    )
    timed = summary.groupBy("device_id").agg(F.sum("_n").alias("timed"))
    return (
        devices.join(timed, "device_id", "left")
        .join(longest, "device_id", "left")
        .select(
            "device_id",
            F.coalesce(F.col("timed"), F.lit(0)).cast("bigint").alias("timed"),
            F.col("g._seconds").alias("max_gap_seconds"),
            F.col("g.gap_start").alias("gap_start"),
            F.col("g.gap_end").alias("gap_end"),
        )
    )


def latest_order_key(event_time_col: Column) -> Column:
    """Order of a device's messages: event time (invalid lowest), broker time, offset, element."""
    return F.struct(
        event_time_col.isNotNull().alias("timed"),
        event_time_col.alias("event_time"),
        F.col("timestamp").alias("broker_time"),
        F.col("offset"),
        F.col("msg_index"),
    )


def latest_reading_per_device(records: DataFrame) -> DataFrame:
    """One row per device with its most recent message's readings."""
    msgs = device_messages(
        records, event_time=event_time(MSG), readings=numeric_fields(readings_object())
    ).filter(F.col("device_id").isNotNull())
    latest = msgs.groupBy("device_id").agg(
        F.max_by(
            F.struct(
                "topic",
                "event_time",
                F.col("timestamp").alias("broker_time"),
                "readings",
            ),
            latest_order_key(F.col("event_time")),
        ).alias("m")
    )
    return latest.select("device_id", "m.topic", "m.event_time", "m.broker_time", "m.readings")


def late_arrivals(records: DataFrame, lag_seconds: float = 60.0) -> DataFrame:
    """Per topic: messages, timed messages, late ones, ones ahead of the broker and the largest lag."""
    msgs = messages(records, None, event_time=event_time(MSG))
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return msgs.withColumn("_lag", lag).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_time").alias("timed"),
        F.count(F.when(F.col("_lag") > F.lit(lag_seconds), F.lit(1))).alias("late"),
        F.count(F.when(F.col("_lag") < 0, F.lit(1))).alias("ahead"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def sample_messages(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of messages.

    Each message is kept when a hash of its key and the seed falls below
    ``fraction``; the choice does not depend on partitioning or run.
    """
    msgs = device_messages(records)
    u = F.pmod(F.xxhash64(*[F.col(c) for c in MESSAGE_KEY], F.lit(seed)), F.lit(1 << 40)) / F.lit(
        float(1 << 40)
    )
    return msgs.filter(u < F.lit(fraction)).select(*MESSAGE_KEY, "device_id")


def interval_batches(records: DataFrame, seconds: int = 2) -> DataFrame:
    """Distinct records per topic and arrival batch, with time and offset ranges."""
    return (
        distinct_records(records.select(*RECORD_KEY, "timestamp"))
        .withColumn("batch_start", batch_of(F.col("timestamp"), seconds))
        .groupBy("topic", "batch_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
    )


def dedupe_messages(records: DataFrame) -> DataFrame:
    """Collapse redeliveries: one row per topic, key and value with its first delivery.

    The group key includes the value bytes; ``min`` over a struct picks the
    first delivery and combines map-side, so a record redelivered very many
    times is still reduced before the shuffle.
    """
    distinct = distinct_records(records.select(*RECORD_KEY, "key", "value", "timestamp"))
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        distinct.groupBy("topic", "key", "value")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            "topic",
            F.col("f.partition").alias("first_partition"),
            F.col("f.offset").alias("first_offset"),
            F.col("f.timestamp").alias("first_time"),
            "deliveries",
        )
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """The records themselves, each distinct content once, as first delivered.

    Keeps the whole record (key, value, topic, partition, offset, timestamp)
    of the first delivery of every (topic, key, value).
    """
    distinct = distinct_records(records.select(*RECORD_KEY, "key", "value", "timestamp"))
    first = F.min(F.struct("timestamp", "partition", "offset"))
    firsts = distinct.groupBy("topic", "key", "value").agg(first.alias("f"))
    return firsts.select(
        "key", "value", "topic",
        F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"),
        F.col("f.timestamp").alias("timestamp"),
    )


def write_deduplicated_records(records: DataFrame, path: str) -> None:
    """Write the first delivery of every distinct record as a Parquet table partitioned by topic."""
    first_deliveries(records).write.mode("overwrite").partitionBy("topic").parquet(path)


def record_text(records: DataFrame) -> DataFrame:
    """Every stored row with its value as UTF-8 text, unchanged."""
    return records.select("topic", "partition", "offset", F.col("value").cast("string").alias("text"))

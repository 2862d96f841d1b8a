"""Sensor readings: projections, filters, rankings and per-batch statistics.

Every function takes the broker records (Kafka columns) and returns a
DataFrame; the message decoding of :mod:`sensorlake.operators.messages` is
shared. ``batch_start`` is the record's broker time floored to the job's
trigger interval (2 seconds by default), which is how a stored table
reproduces the micro-batches of the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.json import field_text, numbers_as_strings, numeric_fields, reading
from sensorlake.functions.times import batch_start as batch_of
from sensorlake.functions.times import hour_start, parse_event_time
from sensorlake.operators.messages import (
    MESSAGE_KEY,
    event_time_text,
    distinct_messages,
    message_elements,
    messages,
    parsed_records,
)
from sensorlake.operators.ranking import (
    global_rank,
    positions_within_groups,
    top_k_per_group,
)
from sensorlake.operators.stats import (
    daily_trend,
    describe,
    map_to_long,
    pair_correlations,
    running_aggregate,
    to_long,
)

BATCH_SECONDS = 2
MSG = "msg"


def order_ties() -> list[Column]:
    """Tie-breaking order of messages: partition, offset, element (all ascending)."""
    return [F.col("partition").asc(), F.col("offset").asc(), F.col("msg_index").asc()]

# Patient vital-sign ranges; readings on a bound count as normal.
BODY_TEMPERATURE_RANGE = (97.0, 99.0)
HEART_RATE_RANGE = (50.0, 150.0)

# Blood-pressure and heart-rate pairs reported by the vital-signs job.
BATCH_VITAL_PAIRS = [
    ("heartRate", "heartRate"),
    ("heartRate", "bpSystolic"),
    ("heartRate", "bpDiastolic"),
    ("bpSystolic", "bpDiastolic"),
]
DEVICE_VITAL_PAIRS = [
    ("heartRate", "bpSystolic"),
    ("heartRate", "bpDiastolic"),
    ("bpSystolic", "bpDiastolic"),
]
VITAL_READINGS = ["heartRate", "bpSystolic", "bpDiastolic"]


def data_reading(name: str) -> Column:
    return reading(MSG, f"$.payload.data.{name}")


def batch_col(seconds: int = BATCH_SECONDS) -> Column:
    return batch_of(F.col("timestamp"), seconds)


def temperatures(records: DataFrame, topic: str = "temperature") -> DataFrame:
    """Distinct temperature messages with guid and reading."""
    return messages(
        records, topic, guid=field_text(MSG, "$.guid"), temperature=data_reading("temperature")
    )


def project_reading(records: DataFrame, topic: str = "temperature", name: str = "temperature") -> DataFrame:
    """The single reading of each message; quoted numbers are read as numbers."""
    return messages(records, topic, **{name: data_reading(name)}).select(
        "partition", "offset", "msg_index", name
    )


def flatten_readings(
    records: DataFrame, topic: str = "climate", names: tuple[str, ...] = ("humidity", "temperature")
) -> DataFrame:
    """One column per reading of ``payload.data``; a missing data object gives nulls."""
    return messages(records, topic, **{n: data_reading(n) for n in names}).select(
        "partition", "offset", "msg_index", *names
    )


def search_value(records: DataFrame, value: float = 100.0, topic: str = "temperature") -> DataFrame:
    """Messages whose reading equals ``value`` exactly, with no tolerance."""
    return (
        temperatures(records, topic)
        .filter(F.col("temperature") == F.lit(value))
        .select("partition", "offset", "msg_index", "guid", "temperature")
    )


def above_threshold(records: DataFrame, threshold: float = 85.0, topic: str = "temperature") -> DataFrame:
    """Messages whose reading is strictly above ``threshold``; null never passes."""
    return (
        temperatures(records, topic)
        .filter(F.col("temperature") > F.lit(threshold))
        .select("partition", "offset", "msg_index", "guid", "temperature")
    )


def outside(c: Column, bounds: tuple[float, float]) -> Column:
    """True when ``c`` lies outside the closed range; false for null."""
    lo, hi = bounds
    return F.coalesce((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(False))


def whole(name: str) -> Column:
    """A reading as a whole number for output; null if it is too large for one."""
    return F.col(name).try_cast("bigint").alias(name)


def vitals_out_of_range(body_temperature: Column, heart_rate: Column) -> Column:
    return outside(body_temperature, BODY_TEMPERATURE_RANGE) | outside(heart_rate, HEART_RATE_RANGE)


def patients(records: DataFrame, topic: str = "patients", **extra: Column) -> DataFrame:
    return messages(
        records,
        topic,
        guid=field_text(MSG, "$.guid"),
        bodytemperature=data_reading("bodytemperature"),
        heartrate=data_reading("heartrate"),
        **extra,
    )


def out_of_range(records: DataFrame, topic: str = "patients") -> DataFrame:
    """Patient messages with body temperature or heart rate outside its range."""
    return (
        patients(records, topic)
        .filter(vitals_out_of_range(F.col("bodytemperature"), F.col("heartrate")))
        .select("partition", "offset", "msg_index", "guid", "bodytemperature", whole("heartrate"))
    )


def patient_triage(records: DataFrame, k: int = 100, topic: str = "patients") -> DataFrame:
    """Per batch, flagged patients by heart rate then body temperature, first ``k``."""
    flagged = patients(
        records,
        topic,
        batch_start=batch_col(),
        event_time=field_text(MSG, "$.eventTime"),
        longitude=data_reading("longitude"),
        latitude=data_reading("latitude"),
    ).filter(vitals_out_of_range(F.col("bodytemperature"), F.col("heartrate")))
    order = [
        F.col("heartrate").desc_nulls_last(),
        F.col("bodytemperature").desc_nulls_last(),
        *order_ties(),
    ]
    ranked = top_k_per_group(flagged, ["batch_start"], order, k)
    return ranked.select(
        "batch_start",
        F.col("rank").cast("int"),
        "guid",
        "event_time",
        whole("heartrate"),
        "bodytemperature",
        "longitude",
        "latitude",
    )


def climate_ranking(records: DataFrame, k: int = 100, topic: str = "climate") -> DataFrame:
    """Per batch, the ``k`` readings with the highest temperature, ranked."""
    climate = messages(
        records,
        topic,
        batch_start=batch_col(),
        temperature=data_reading("temperature"),
        humidity=data_reading("humidity"),
    ).filter(F.col("temperature").isNotNull())
    ranked = top_k_per_group(
        climate, ["batch_start"], [F.col("temperature").desc(), *order_ties()], k
    )
    return ranked.select(
        "batch_start",
        F.col("rank").cast("int"),
        "temperature",
        "humidity",
        "partition",
        "offset",
        "msg_index",
    )


def sort_readings(records: DataFrame, topic: str = "stations") -> DataFrame:
    """All messages ranked 1..n by temperature, highest first, nulls last."""
    stations = messages(
        records,
        topic,
        temperature=data_reading("temperature"),
        humidity=data_reading("humidity"),
        pressure=data_reading("pressure"),
    ).select("partition", "offset", "msg_index", "temperature", "humidity", "pressure")
    ranked = global_rank(stations, [F.col("temperature").desc_nulls_last(), *order_ties()])
    return ranked.select(
        "rank", "partition", "offset", "msg_index", "temperature", "humidity", "pressure"
    )


def top_readings(records: DataFrame, k: int = 3, topic: str = "temperature") -> DataFrame:
    """The ``k`` highest readings of each device."""
    valid = temperatures(records, topic).filter(
        F.col("guid").isNotNull() & F.col("temperature").isNotNull()
    )
    ranked = top_k_per_group(valid, ["guid"], [F.col("temperature").desc(), *order_ties()], k)
    return ranked.select(
        F.col("guid").alias("device"),
        F.col("rank").cast("int"),
        "temperature",
        "partition",
        "offset",
        "msg_index",
    )


def batch_peak(records: DataFrame, topic: str = "temperature") -> DataFrame:
    """Highest reading and number of readings in each batch with a reading."""
    return (
        messages(records, topic, batch_start=batch_col(), temperature=data_reading("temperature"))
        .groupBy("batch_start")
        .agg(F.max("temperature").alias("peak"), F.count("temperature").alias("readings"))
        .filter(F.col("readings") > 0)
    )


def reading_count(records: DataFrame) -> DataFrame:
    """Messages per topic and batch; redelivered copies at new offsets count again."""
    return (
        messages(records, None, batch_start=batch_col())
        .groupBy("topic", "batch_start")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def all_readings(records: DataFrame, exclude_topics: tuple[str, ...] = ("health",)) -> DataFrame:
    """One row per message and numeric field of ``payload.data``.

    Field names are kept as written (case-sensitive); text such as '41.2N'
    is not a reading.
    """
    topics = records.filter(~F.col("topic").isin(list(exclude_topics)))
    msgs = messages(topics, None, readings=numeric_fields(F.variant_get(MSG, "$.payload.data", "variant")))
    return map_to_long(msgs, [*MESSAGE_KEY, "timestamp"], "readings")


def describe_readings(records: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per topic and reading."""
    return describe(all_readings(records), ["topic", "reading"])


def approx_reading_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 per topic and reading (rank error about n / accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        all_readings(records)
        .groupBy("topic", "reading")
        .agg(F.count("value").alias("n"), q.alias("q"))
        .select(
            "topic",
            "reading",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def reading_outliers(records: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Readings more than ``z_limit`` sample standard deviations from their mean.

    The per-(topic, reading) statistics are one small row each; Spark's
    adaptive execution broadcasts them to the readings after measuring them.
    """
    values = all_readings(records)
    stats = values.groupBy("topic", "reading").agg(
        F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd")
    )
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return (
        values.join(stats, ["topic", "reading"])
        .filter(F.col("_sd").isNotNull() & (F.col("_sd") > 0))
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > F.lit(z_limit))
        .select("topic", "reading", "partition", "offset", "msg_index", "value", "z")
    )


def vitals(records: DataFrame, topic: str = "vitals", **extra: Column) -> DataFrame:
    return messages(records, topic, **{n: data_reading(n) for n in VITAL_READINGS}, **extra)


def vitals_summary(records: DataFrame, topic: str = "vitals") -> DataFrame:
    """Per batch and vital sign: n, mean, sample standard deviation, min and max.

    Every batch with a message gets a row for each vital sign, with n = 0
    when that sign is missing from all its messages.
    """
    long = to_long(vitals(records, topic, batch_start=batch_col()), ["batch_start"], VITAL_READINGS)
    return describe(long, ["batch_start", "reading"])


def correlate_readings(records: DataFrame, topic: str = "vitals") -> DataFrame:
    """Per batch, Pearson correlations of the vital-sign pairs."""
    return pair_correlations(
        vitals(records, topic, batch_start=batch_col()), ["batch_start"], BATCH_VITAL_PAIRS
    )


def device_vital_correlations(records: DataFrame, topic: str = "vitals") -> DataFrame:
    """Per device, Pearson correlations of heart rate and blood pressures."""
    per_device = vitals(records, topic, device=field_text(MSG, "$.guid")).filter(
        F.col("device").isNotNull()
    )
    return pair_correlations(per_device, ["device"], DEVICE_VITAL_PAIRS)


def vehicles(records: DataFrame, topic: str = "vehicles", **extra: Column) -> DataFrame:
    return messages(
        records,
        topic,
        guid=field_text(MSG, "$.guid"),
        low=data_reading("low"),
        range=data_reading("range"),
        humidity=data_reading("humidity"),
        temperature=data_reading("temperature"),
        longitude=data_reading("longitude"),
        latitude=field_text(MSG, "$.payload.data.latitude"),
        **extra,
    )


def vehicle_fuel_report(records: DataFrame, topic: str = "vehicles") -> DataFrame:
    """Per batch, every vehicle reading with all low-fuel vehicles listed first."""
    batch = vehicles(records, topic, batch_start=batch_col())
    low_first = F.when(F.col("low") == 1, F.lit(0)).otherwise(F.lit(1))
    placed = positions_within_groups(
        batch, ["batch_start"], low_first, ["partition", "offset", "msg_index"]
    )
    return placed.select(
        "batch_start",
        "partition",
        "offset",
        "msg_index",
        "guid",
        whole("low"),
        "range",
        "humidity",
        "temperature",
        "longitude",
        "latitude",
        "position",
    )


def latest_key(event_time_col: Column) -> Column:
    """Sort key of a device's message: event time (invalid lowest), then broker order."""
    return F.struct(
        event_time_col.isNotNull().alias("timed"),
        event_time_col.alias("event_time"),
        F.col("timestamp").alias("broker_time"),
        F.col("offset"),
        F.col("msg_index"),
    )


def low_fuel_vehicles(records: DataFrame, topic: str = "vehicles") -> DataFrame:
    """Vehicles whose latest message reports low fuel, with that message's range and position.

    The latest message is found with ``max_by`` on a struct key, an
    aggregate that combines map-side, so a busy vehicle costs no more than
    a quiet one after the first stage.
    """
    msgs = vehicles(records, topic, event_time_text=event_time_text(MSG)).filter(
        F.col("guid").isNotNull()
    )
    keyed = msgs.withColumn("_et", parse_event_time(F.col("event_time_text")))
    latest = keyed.groupBy(F.col("guid").alias("vehicle")).agg(
        F.max_by(
            F.struct("event_time_text", "low", "range", "longitude", "latitude"),
            latest_key(F.col("_et")),
        ).alias("m")
    )
    return latest.filter(F.col("m.low") == 1).select(
        "vehicle",
        "m.event_time_text",
        "m.range",
        "m.longitude",
        "m.latitude",
    )


def encode_messages(records: DataFrame, topic: str = "temperature") -> DataFrame:
    """Re-encode each temperature message as a JSON envelope that decodes to the same values."""
    msgs = messages(
        records,
        topic,
        guid=field_text(MSG, "$.guid"),
        destination=field_text(MSG, "$.destination"),
        eventTime=field_text(MSG, "$.eventTime"),
        format=field_text(MSG, "$.payload.format"),
        temperature=data_reading("temperature"),
    )
    envelope = F.struct(
        "guid",
        "destination",
        "eventTime",
        F.struct("format", F.struct("temperature").alias("data")).alias("payload"),
    )
    return msgs.select("partition", "offset", "msg_index", F.to_json(envelope).alias("json"))


def decode_messages(records: DataFrame, exclude_topics: tuple[str, ...] = ("health",)) -> DataFrame:
    """Envelope fields and ``payload.data`` as a map of field text per message.

    Field values keep their JSON text: strings without quotes, numbers and
    booleans as text; JSON nulls are left out. The map is read with
    ``from_json`` from text with its numbers in quotes, so ``72.50`` stays
    ``72.50``; objects and arrays among the values are read from the text as sent.
    """
    topics = records.filter(~F.col("topic").isin(list(exclude_topics)))
    data_schema = "struct<payload: struct<data: map<string,string>>>"
    parsed = parsed_records(topics)

    def data_of(text: Column) -> Column:
        elements = F.from_json(text, f"array<{data_schema}>")
        element = F.when(F.col("shape") == "object", F.from_json(text, data_schema)).otherwise(
            F.element_at(elements, F.col("msg_index") + 1)
        )
        return element["payload"]["data"]

    rows = parsed.select(
        *["topic", "partition", "offset", "timestamp"],
        "shape",
        "text",
        F.posexplode(message_elements(F.col("parsed"), F.col("shape"))).alias("msg_index", "msg"),
    ).filter(F.col("msg").isNotNull())
    data = F.transform_values(
        data_of(numbers_as_strings(F.col("text"))),
        lambda k, v: F.when(v.rlike(r"^[{\[]"), F.element_at(data_of(F.col("text")), k)).otherwise(v),
    )
    out = rows.select(
        *MESSAGE_KEY,
        field_text(MSG, "$.guid").alias("guid"),
        field_text(MSG, "$.destination").alias("destination"),
        event_time_text(MSG).alias("event_time_text"),
        field_text(MSG, "$.payload.format").alias("format"),
        F.map_filter(data, lambda k, v: v.isNotNull()).alias("data"),
    )
    return distinct_messages(out)


def parse_event_times(records: DataFrame) -> DataFrame:
    """Event-time text of every message and its UTC timestamp (null when invalid)."""
    return messages(records, None, event_time_text=event_time_text(MSG)).select(
        *MESSAGE_KEY,
        "event_time_text",
        parse_event_time(F.col("event_time_text")).alias("event_time"),
    )


def hourly_reading_stats(records: DataFrame) -> DataFrame:
    """Per topic, reading and event-time hour: n, mean, min and max.

    Late messages count in the hour of their own event time; messages
    without a valid event time are left out.
    """
    msgs = messages(
        records,
        None,
        event_time=parse_event_time(event_time_text(MSG)),
        readings=numeric_fields(F.variant_get(MSG, "$.payload.data", "variant")),
    ).filter(F.col("event_time").isNotNull())
    long = map_to_long(
        msgs.withColumn("hour_start", hour_start(F.col("event_time"))), ["topic", "hour_start"], "readings"
    )
    return long.groupBy("topic", "reading", "hour_start").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def batch_totals(records: DataFrame, topic: str = "temperature") -> DataFrame:
    """Per batch with a message: count and sum of its non-null readings."""
    return (
        messages(records, topic, batch_start=batch_col(), temperature=data_reading("temperature"))
        .groupBy("batch_start")
        .agg(
            F.count("temperature").alias("batch_count"),
            F.sum("temperature").alias("batch_sum"),
            F.max("temperature").alias("batch_peak"),
        )
    )


def running_totals(records: DataFrame, topic: str = "temperature") -> DataFrame:
    """Running count, sum and mean of the readings after each batch (stored form)."""
    running = running_aggregate(batch_totals(records, topic), "batch_start", sums=["batch_count", "batch_sum"])
    count = F.coalesce(F.col("running_batch_count"), F.lit(0)).cast("bigint")
    return running.select(
        "batch_start",
        "batch_count",
        "batch_sum",
        count.alias("running_count"),
        F.when(count > 0, F.col("running_batch_sum")).alias("running_sum"),
        F.when(count > 0, F.col("running_batch_sum") / count).alias("running_mean"),
    )


def running_max(records: DataFrame, initial: float = 0.0, topic: str = "temperature") -> DataFrame:
    """Batch peak and running maximum, seeded with ``initial``, after each batch."""
    running = running_aggregate(batch_totals(records, topic), "batch_start", maxes=["batch_peak"])
    return running.select(
        "batch_start",
        "batch_peak",
        F.greatest(F.col("running_batch_peak"), F.lit(initial)).alias("running_max"),
    )


def patient_alerts_hourly(records: DataFrame, topic: str = "patients") -> DataFrame:
    """Per event hour: patient messages, flagged ones and distinct patients."""
    msgs = patients(records, topic, event_time=parse_event_time(event_time_text(MSG))).filter(
        F.col("event_time").isNotNull()
    )
    flagged = vitals_out_of_range(F.col("bodytemperature"), F.col("heartrate"))
    return msgs.groupBy(hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(flagged, F.lit(1))).alias("flagged"),
        F.count_distinct("guid").alias("distinct_patients"),
    )


def vital_sign_trends(records: DataFrame, topic: str = "vitals") -> DataFrame:
    """Per device and vital sign: how its daily mean changes per day, over all days on record."""
    read = messages(records, topic, device_id=field_text(MSG, "$.guid"), time=parse_event_time(event_time_text(MSG)), **{x: data_reading(x) for x in VITAL_READINGS})
    known = read.dropna(subset=["device_id", "time"])
    return daily_trend(to_long(known, ["device_id", "time"], VITAL_READINGS), ["device_id", "reading"], "time")

"""Broker records to sensor messages.

A record value holds one JSON object (one message) or a JSON array (one
message per object in it). Whatever isn't an object or an array of objects is
reported by :func:`rejected_records` instead of failing the batch.

Records can be stored more than once (rows equal in topic, partition and
offset are verbatim copies). Deduplication is done *after* the fields a job
needs have been extracted, so the shuffle that removes copies carries a few
small columns instead of the raw JSON text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from sensorlake.functions.json import (
    field_text,
    is_variant_object,
    parse_variant,
    record_text,
    single_value_shape,
    variant_elements,
)
from sensorlake.functions.times import parse_event_time

RECORD_KEY = ["topic", "partition", "offset"]
MESSAGE_KEY = ["topic", "partition", "offset", "msg_index"]
RECORD_COLUMNS = ["key", "topic", "partition", "offset", "timestamp", "timestampType"]


def for_topics(records: DataFrame, topics: str | Iterable[str] | None) -> DataFrame:
    """Keep the records of some topics; the filter reaches the Parquet scan."""
    if topics is None:
        return records
    if isinstance(topics, str):
        return records.filter(F.col("topic") == topics)
    return records.filter(F.col("topic").isin(list(topics)))


def parsed_records(records: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8 value), ``parsed`` (VARIANT) and ``shape``.

    ``shape`` is 'object' or 'array' for a value holding exactly one JSON
    object or array, and null otherwise. An object that repeats a key is valid
    JSON; the session is told to parse it, and the last value counts.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = record_text(F.col("value"))
    df = records.withColumn("text", text).withColumn("parsed", parse_variant(F.col("text")))
    return df.withColumn(
        "shape", F.when(F.col("parsed").isNotNull(), single_value_shape(F.col("text")))
    )


def message_elements(parsed: Column, shape: Column) -> Column:
    """The messages of a parsed record as an array of VARIANT objects.

    An object is one message; an array gives its elements, with null in the
    place of those that aren't objects. Any other value gives null.
    """
    objects = F.transform(variant_elements(parsed), lambda e: F.when(is_variant_object(e), e))
    return F.when(shape == "object", F.array(parsed)).when(shape == "array", objects)


def holds_objects_only(parsed: Column, shape: Column) -> Column:
    """True for a parsed record that is one object or an array of nothing but objects."""
    elements = variant_elements(parsed)
    return F.coalesce((shape == "object") | ((shape == "array") & F.forall(elements, lambda e: is_variant_object(e))), F.lit(False))


def explode_messages(records: DataFrame) -> DataFrame:
    """One row per message with the record's columns, ``msg_index`` and ``msg``.

    ``msg`` is the message as VARIANT. An object value gives msg_index 0; an
    array of objects gives one row per element at its 0-based position.
    Copies of a record are not removed here; see :func:`distinct_messages`.
    """
    cols = [c for c in RECORD_COLUMNS if c in records.columns]
    df = parsed_records(records)
    return df.select(
        *cols,
        F.posexplode(message_elements(F.col("parsed"), F.col("shape"))).alias("msg_index", "msg"),
    ).filter(F.col("msg").isNotNull())


def _groupable(dtype) -> bool:
    if isinstance(dtype, (MapType, VariantType)):
        return False
    if isinstance(dtype, StructType):
        return all(_groupable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _groupable(dtype.elementType)
    return True


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Count each stored record once: drop copies by topic, partition, offset and element.

    Copies of a record are verbatim, so rows equal in the key are equal in
    every extracted column. Grouping on all columns then removes them with a
    hash aggregate; keeping the first of each key instead would need a sort
    on both sides of the shuffle for text columns. Columns that cannot be
    grouped on (maps) fall back to ``dropDuplicates`` on the key.
    """
    if all(_groupable(f.dataType) for f in messages.schema.fields):
        return messages.distinct()
    return messages.dropDuplicates(MESSAGE_KEY)


def distinct_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(RECORD_KEY)


def device_id(msg: Column | str = "msg", topic: Column | str = "topic") -> Column:
    """Sending device: ``deviceId`` for health checks, ``guid`` for sensors."""
    topic = F.col(topic) if isinstance(topic, str) else topic
    return F.when(topic == "health", field_text(msg, "$.deviceId")).otherwise(
        field_text(msg, "$.guid")
    )


def event_time_text(msg: Column | str = "msg") -> Column:
    """``eventTime`` text, or ``timestamp`` for envelopes that carry that instead."""
    return F.coalesce(field_text(msg, "$.eventTime"), field_text(msg, "$.timestamp"))


def event_time(msg: Column | str = "msg") -> Column:
    return parse_event_time(event_time_text(msg))


def messages(
    records: DataFrame,
    topics: str | Iterable[str] | None = None,
    **fields: Column,
) -> DataFrame:
    """Distinct messages of some topics with the key columns and named fields.

    Each keyword names an output column computed from ``msg`` and the record
    columns. The fields are extracted before copies are removed, so only
    these columns travel through the deduplicating shuffle.
    """
    exploded = explode_messages(for_topics(records, topics))
    projected = exploded.select(
        *MESSAGE_KEY, "timestamp", *[expr.alias(name) for name, expr in fields.items()]
    )
    return distinct_messages(projected)


def rejected_records(records: DataFrame) -> DataFrame:
    """Distinct records that aren't messages alone, with their raw text and a reason.

    reason is 'null' for a null value and 'invalid' for text that is not
    exactly one JSON object or array of objects. An empty array is not a
    reject: it is framing with nothing in it.
    """
    df = parsed_records(distinct_records(records.select(*RECORD_KEY, "value")))
    valid = holds_objects_only(F.col("parsed"), F.col("shape"))
    reason = F.when(F.col("value").isNull(), F.lit("null")).when(~valid, F.lit("invalid"))
    return (
        df.select(*RECORD_KEY, reason.alias("reason"), F.col("text").alias("raw"))
        .filter(F.col("reason").isNotNull())
    )

"""Run user SQL over a batch of decoded messages registered as a named view."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.json import field_text, numeric_fields, reading
from sensorlake.functions.schemas import reading_names
from sensorlake.operators.devices import device_id, readings_object
from sensorlake.operators.messages import MESSAGE_KEY, event_time, event_time_text, messages

# Default question asked of a batch: message counts, devices and event-time span per topic.
DEFAULT_SQL = """
SELECT topic,
       count(*) AS messages,
       count(DISTINCT device_id) AS devices,
       min(event_time) AS first_event,
       max(event_time) AS last_event
FROM {view}
GROUP BY topic
"""


def message_table(records: DataFrame) -> DataFrame:
    """Decoded messages as a flat table: key, broker time, device, event time and readings."""
    return messages(
        records,
        None,
        device_id=device_id(),
        event_time_text=event_time_text(),
        event_time=event_time(),
        readings=numeric_fields(readings_object()),
    ).select(*MESSAGE_KEY, F.col("timestamp").alias("broker_time"), "device_id", "event_time_text", "event_time", "readings")


def nested_messages(records: DataFrame, topic: str, kind: str | None = None) -> DataFrame:
    """The messages of a topic as users write SQL on them: the envelope's fields, with readings as numbers under ``payload.data``.

    ``kind`` names the declared kind of message, if the topic has another name.
    """
    parts = [*MESSAGE_KEY, "timestamp"]
    data = {x: reading("msg", f"$.payload.data.{x}") for x in reading_names(kind or topic)}
    fields = {
        "guid": field_text("msg", "$.guid"), "destination": field_text("msg", "$.destination"), "eventTime": event_time_text("msg"),
        "payload": F.struct(field_text("msg", "$.payload.format").alias("format"), F.struct(*(x.alias(name) for name, x in data.items())).alias("data")),
    }
    return messages(records, topic, **fields).select(*parts, *fields)


def sql_on_view(df: DataFrame, sql: str, view: str = "messages") -> DataFrame:
    """The result of ``sql``, any text that runs unchanged, over ``df`` as a view, which is dropped again."""
    spark = df.sparkSession
    df.createOrReplaceTempView(view)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.dropTempView(view)


def sql_over(df: DataFrame, sql: str, view: str | None = None) -> DataFrame:
    """Register ``df`` as a temporary view, run ``sql`` over it and drop the view.

    ``sql`` may name the view as ``{view}``. The result is analysed while the
    view exists, so it stays valid after the view is dropped. Without a
    name, a unique one is taken so concurrent batches do not collide.
    """
    name = view or f"messages_{uuid.uuid4().hex}"
    return sql_on_view(df, sql.replace("{view}", name), name)

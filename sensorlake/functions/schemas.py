"""Declared message schemas, one per sensor kind.

Readings are declared as text: ``from_json`` turns a quoted number into
null for a numeric field, so readings are read as text and then cast, which
accepts ``72.5`` and ``"72.5"`` alike. Field names are matched exactly, so
``heartRate`` (vital signs) and ``heartrate`` (patients) stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


def sensor_envelope(*readings: str, time_field: str = "eventTime") -> StructType:
    """guid, destination, event time and ``payload {format, data {readings}}``."""
    return StructType(
        _text("guid", "destination", time_field)
        + [
            StructField(
                "payload",
                StructType(_text("format") + [StructField("data", StructType(_text(*readings)))]),
            )
        ]
    )


# Message schema of each sensor topic, with its readings in the order sent.
TOPIC_SCHEMAS = {
    "temperature": sensor_envelope("temperature"),
    "climate": sensor_envelope("humidity", "temperature"),
    "stations": sensor_envelope("temperature", "humidity", "pressure", time_field="timestamp"),
    "patients": sensor_envelope("longitude", "latitude", "bodytemperature", "heartrate"),
    "vitals": sensor_envelope("heartRate", "bpSystolic", "bpDiastolic"),
    "vehicles": sensor_envelope("humidity", "temperature", "low", "range", "longitude", "latitude"),
    "health": StructType(
        _text("messageId", "name", "namespace", "payloadVersion", "deviceId", "eventTime")
        + [StructField("payload", StructType(_text("description", "isHealthy")))]
    ),
}


def reading_names(kind: str) -> list[str]:
    """The readings that a sensor topic's messages declare."""
    return TOPIC_SCHEMAS[kind]["payload"].dataType["data"].dataType.fieldNames()


def decode_with_schema(text: Column, shape: Column, schema: StructType) -> Column:
    """The messages of a record text as an array of structs of the declared schema.

    ``shape`` is the record's single-value shape ('object' or 'array'); any
    other record gives null, so malformed input yields no message.
    """
    return F.when(shape == "object", F.array(F.from_json(text, schema))).when(
        shape == "array", F.from_json(text, ArrayType(schema))
    )

"""Stored inputs: Parquet tables named after the feeds they hold.

A folder holds one ``<name>.parquet`` per table. Filters and column
selections applied later reach the Parquet scan (``PushedFilters`` and
``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Kafka's record columns, as the Kafka source and the stored dumps deliver them.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

METER_ROW_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ["unused", "customer_id", "date", "hour", "humidity", "temperature", "kw"]
    ]
)

SOCKET_LINE_SCHEMA = StructType(
    [StructField("value", StringType()), StructField("received", TimestampType())]
)

SCHEMAS = {
    "sensor_records": RECORD_SCHEMA,
    "line_records": RECORD_SCHEMA,
    "meter_rows": METER_ROW_SCHEMA,
    "socket_lines": SOCKET_LINE_SCHEMA,
    "status_records": RECORD_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_meter_csv(spark: SparkSession, path: str) -> DataFrame:
    """Meter export files as rows of text cells; header rows stay, for the meter operators to drop.

    Cells in quotes may hold commas, line breaks and doubled quotes.
    """
    return spark.read.schema(METER_ROW_SCHEMA).option("multiLine", True).option("escape", '"').csv(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a stored table as a stream of files, with its declared schema.

    The table name is given as a one-option glob (``{name.parquet}``), which
    the file source accepts whether the table is one file or a folder of
    files; new files appearing in a folder arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")

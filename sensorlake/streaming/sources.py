"""Live sources: Kafka topics and a text socket.

Both return streaming DataFrames with the same columns as the stored
tables, so every operator of the library runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(brokers: str, topics: str, starting_offsets: str = "latest") -> dict[str, str]:
    """Options of the Kafka source for a broker list and comma-separated topics."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def kafka_records(
    spark: SparkSession, brokers: str, topics: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Records of Kafka topics with the broker columns (key, value, topic, partition, offset, timestamp).

    Needs the ``spark-sql-kafka`` package on the cluster's class path.
    """
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(brokers, topics, starting_offsets).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def socket_options(host: str, port: int) -> dict[str, str]:
    return {"host": host, "port": str(port), "includeTimestamp": "true"}


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket as ``value`` and arrival time ``received``."""
    reader = spark.readStream.format("socket")
    for k, v in socket_options(host, port).items():
        reader = reader.option(k, v)
    return reader.load().select("value", F.col("timestamp").alias("received"))

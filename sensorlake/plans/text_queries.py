"""Stored-table queries over the free-text socket feed (``socket_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import words
from sensorlake.sources.tables import read_table

TABLE = "socket_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.words.word_count`."""
    return words.word_count(_lines(spark, folder))


def approx_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.words.top_words`."""
    return words.top_words(_lines(spark, folder), 100)


def word_count_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`sensorlake.operators.words.word_count_per_interval`."""
    return words.word_count_per_interval(_lines(spark, folder), 1)

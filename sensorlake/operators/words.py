"""Word counts over free-text lines (operator notes and device chatter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.text import split_words
from sensorlake.functions.times import interval_start


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word of each line, split on single spaces with empty words kept."""
    return lines.select(*keep, F.explode(split_words(F.col("value"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each word over all lines; case, accents and Unicode form matter."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_interval(lines: DataFrame, seconds: int = 1, time_col: str = "received") -> DataFrame:
    """Word counts per arrival interval, the stored form of a 1-second stream batch."""
    batched = lines.withColumn("batch_start", interval_start(F.col(time_col), seconds))
    return (
        words(batched, "batch_start")
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts, ranked (ties by word).

    Counts are exact: the map-side combined ``count`` keeps one row per word
    and task before the shuffle, and Spark's ``TakeOrderedAndProject`` keeps
    only the top ``k`` of each partition, so the estimate equals the count.
    """
    counts = word_count(lines)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", F.col("count").alias("estimate"))


def words_per_bucket(lines: DataFrame, gap_seconds: int = 60, time_col: str = "received") -> DataFrame:
    """Per bucket of ``gap_seconds`` and word: the count, and the first and last arrival of its lines.

    Lines in one bucket are less than the gap apart, so they belong to one session. The
    counts can be kept on a stream, whatever order the lines arrive in.
    """
    bucketed = lines.withColumn("bucket", interval_start(F.col(time_col), gap_seconds))
    return words(bucketed, "bucket", time_col).groupBy("bucket", "word").agg(
        F.count(F.lit(1)).alias("count"), F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )


def session_word_counts(buckets: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Word counts per session, from :func:`words_per_bucket`: a session ends where no line comes for ``gap_seconds``.

    Only one row for each bucket of time is put in order, however many lines it has.
    """
    order = Window.orderBy("bucket")
    times = buckets.groupBy("bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) >= gap_seconds * 1_000_000
    sessions = times.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    bounds = sessions.groupBy("session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"))
    counts = buckets.join(sessions.select("bucket", "session"), "bucket").groupBy("session", "word").agg(F.sum("count").alias("count"))
    return counts.join(bounds, "session").select("session_start", "session_end", "word", "count")

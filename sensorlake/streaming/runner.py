"""Start streaming queries with a checkpoint, and replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.session import scratch_path


def start(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    for_each_batch: Callable[[DataFrame, int], None] | None = None,
    sink_format: str | None = None,
    sink_path: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query whose progress and state live in ``checkpoint``.

    Restarting with the same checkpoint resumes after the last committed
    batch: no input is lost and none is counted twice.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if for_each_batch is not None:
        writer = writer.foreachBatch(for_each_batch)
    elif sink_format is not None:
        writer = writer.format(sink_format)
        if sink_path is not None:
            writer = writer.option("path", sink_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything available and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def replay_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new checkpoint folder and output folder for one replay of a stored table."""
    base = scratch_path(spark, purpose)
    return f"{base}/checkpoint", f"{base}/output"

"""Reassemble line-fragmented JSON documents arriving as a stream.

A message can straddle two micro-batches. Each batch is handled with the
stored-table reassembly of :mod:`sensorlake.operators.reassembly` applied
to the batch's lines plus the unfinished tail left by the previous batch:

* a message is *closed* once no offset is missing from its start to its own
  closing ``]`` line or to the next message's start; closed messages are
  emitted (when they parse) and their lines are consumed;
* of consumed lines a *settled range* stays behind: one row that ends the
  message before it and keeps later pieces from joining that one. Ranges
  that meet become one;
* pieces that belong to no message (before the first start, after a closing
  bracket) are dropped when they directly follow a settled range, as no
  start can come between; until then they are carried;
* at most ``max_tail_pieces`` rows per (topic, partition), the newest, are
  carried to the next batch. Older ones are *parked*: they stay in the tail
  folder of their batch, and :func:`flush_tail` reads them again.

So emitted and flushed messages together are those of the stored table, in
whatever order and batches the lines arrive.

Output and tail are written under folders named after the batch id and
overwritten on replay, so a restarted query neither loses nor repeats a
message. The whole computation is Spark SQL; no Python runs on the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sensorlake.operators.messages import RECORD_KEY
from sensorlake.operators.reassembly import (
    PARTITION_KEY,
    _assemble,
    _block,
    _distinct_lines,
    is_whole,
    assign_owners,
    pieces,
)
from sensorlake.streaming.sinks import BATCH_COLUMN, batch_folder

OUTPUT_COLUMNS = [
    "topic", "partition", "first_offset", "msg_index", "last_offset", "lines", "message", "first_time"
]
LINE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
PIECE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("piece", StringType()),
        StructField("pos", LongType()),
        StructField("is_start", BooleanType()),
        StructField("is_end", BooleanType()),
        StructField("is_array_line", BooleanType()),
        StructField("settled_upto", LongType()),
    ]
)
PIECE_COLUMNS = PIECE_SCHEMA.fieldNames()


def _tails(spark: SparkSession, tail_root: str) -> DataFrame:
    """The tail rows of all batches."""
    schema = StructType([*PIECE_SCHEMA.fields, StructField("parked", BooleanType()), StructField(BATCH_COLUMN, LongType())])
    return spark.read.schema(schema).parquet(tail_root)


def previous_tail(spark: SparkSession, tail_root: str, batch_id: int) -> DataFrame | None:
    """The unfinished pieces carried on by the latest batch before ``batch_id``, if any."""
    try:
        tails = _tails(spark, tail_root)
        newest = tails.filter(F.col(BATCH_COLUMN) < batch_id).agg(F.max(BATCH_COLUMN)).first()[0]
    except AnalysisException:
        return None
    if newest is None:
        return None
    carried = (F.col(BATCH_COLUMN) == newest) & ~F.coalesce("parked", F.lit(False))
    return tails.filter(carried).select(*PIECE_COLUMNS)


def batch_pieces(lines: DataFrame, tail: DataFrame | None, block_size: int = 100_000) -> DataFrame:
    """Pieces of a batch's lines plus the pieces carried over, each piece once.

    Both are clustered by (topic, partition, offset block), the clustering
    the ordering windows use, so removing repeats costs no extra shuffle.
    A one-line array also ends itself: no later piece belongs to it.
    """
    fresh = (
        pieces(_distinct_lines(lines, block_size))
        .withColumn("is_end", F.col("is_end") | F.col("is_array_line"))
        .withColumn("settled_upto", F.lit(None).cast("long"))
        .select("_block", *PIECE_COLUMNS)
    )
    if tail is None:
        return fresh
    carried = tail.select(*PIECE_COLUMNS).withColumn("_block", _block(block_size))
    return (
        fresh.unionByName(carried)
        .repartition(*PARTITION_KEY, "_block")
        .dropDuplicates([*PARTITION_KEY, "_block", "pos", "settled_upto"])
    )


def _settle(done: DataFrame, assigned: DataFrame) -> DataFrame:
    """Settled ranges, joined where they meet, and the pieces without a message whose start may still come."""
    ranges = done.select(
        *PARTITION_KEY,
        F.col("_first").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("string").alias("piece"),
        F.col("owner").alias("pos"),
        F.lit(True).alias("is_start"),
        F.lit(True).alias("is_end"),
        F.lit(False).alias("is_array_line"),
        F.col("_upto").alias("settled_upto"),
    )
    others = assigned.filter(F.col("settled_upto").isNotNull() | F.col("owner").isNull()).select(*PIECE_COLUMNS)
    in_order = Window.partitionBy(*PARTITION_KEY).orderBy("pos")
    reach = F.coalesce("settled_upto", "offset")
    before = F.max(reach).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        ranges.unionByName(others)
        .withColumn("_apart", F.coalesce(F.col("offset") > before + 1, F.lit(True)).cast("int"))
        .withColumn("_run", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    run = Window.partitionBy(*PARTITION_KEY, "_run")
    return (
        runs.withColumn("_from", F.min(F.when(F.col("settled_upto").isNotNull(), F.col("pos"))).over(run))
        .withColumn("_reach", F.max(reach).over(run))
        .filter(F.col("_from").isNull() | (F.col("pos") <= F.col("_from")))
        .withColumn("settled_upto", F.when(F.col("settled_upto").isNotNull(), F.col("_reach")))
        .select(*PIECE_COLUMNS)
    )


def split_closed(
    assigned: DataFrame, max_tail_pieces: int, in_order: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Closed whole messages, the tail, and closed messages that do not parse.

    Pieces are carried rather than lines: once one half of a split ``},{``
    line is consumed, only the other half travels on. The tail's ``parked``
    rows are those beyond ``max_tail_pieces``. ``in_order`` says that no
    offset arrives after a higher one of its partition, so that a closing
    ``]`` line closes its message even where offsets are missing.
    ``assigned`` are pieces with owners (:func:`assign_owners`); callers
    persist it, as every output reads it.
    """
    present = assigned.filter(F.col("settled_upto").isNull())
    from_arrays, from_lines = _assemble(present)

    per_message = present.filter(F.col("owner").isNotNull() & ~F.col("is_array_line")).groupBy(
        *PARTITION_KEY, "owner"
    ).agg(
        F.min("offset").alias("_first"),
        F.max("offset").alias("_last"),
        F.count_distinct("offset").alias("_n"),
        F.max(F.col("is_end").cast("int")).alias("_has_end"),
    )
    following = Window.partitionBy(*PARTITION_KEY).orderBy("owner")
    starts = assigned.filter(F.col("is_start")).select(*PARTITION_KEY, F.col("pos").alias("owner"), "offset")
    next_start = starts.withColumn("_next_offset", F.lead("offset").over(following)).select(
        *PARTITION_KEY, "owner", "_next_offset"
    )
    complete = F.lit(in_order) | (F.col("_n") == F.col("_last") - F.col("_first") + 1)
    followed = F.coalesce(F.col("_next_offset") <= F.col("_last") + 1, F.lit(False))
    # A last line that also starts the next message is settled with that one.
    shared = F.coalesce(F.col("_next_offset") == F.col("_last"), F.lit(False))
    closed_owners = (
        per_message.join(next_start, [*PARTITION_KEY, "owner"], "left")
        .filter(complete & ((F.col("_has_end") == 1) | followed))
        .select(*PARTITION_KEY, "owner", "_first", (F.col("_last") - shared.cast("int")).alias("_upto"))
    )
    array_owners = present.filter(F.col("is_array_line")).select(
        *PARTITION_KEY, F.col("pos").alias("owner"), F.col("offset").alias("_first"), F.col("offset").alias("_upto")
    )
    done = closed_owners.unionByName(array_owners)

    closed = from_arrays.unionByName(from_lines).join(
        done.select(*PARTITION_KEY, "owner"), [*PARTITION_KEY, "owner"], "left_semi"
    )
    emitted = closed.filter(is_whole(F.col("message"))).select(*OUTPUT_COLUMNS)
    broken = closed.filter(~is_whole(F.col("message"))).select(*OUTPUT_COLUMNS)

    unfinished = (
        present.filter(F.col("owner").isNotNull())
        .join(done.select(*PARTITION_KEY, "owner"), [*PARTITION_KEY, "owner"], "left_anti")
        .select(*PIECE_COLUMNS)
    )
    newest = Window.partitionBy(*PARTITION_KEY).orderBy(F.col("pos").desc())
    tail = unfinished.unionByName(_settle(done, assigned)).select(
        *PIECE_COLUMNS, (F.row_number().over(newest) > max_tail_pieces).alias("parked")
    )
    return emitted, tail, broken


def reassembly_writer(output: str, tail_root: str, max_tail_pieces: int = 10_000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function emitting closed messages and carrying the tail forward."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        all_pieces = batch_pieces(batch.select(*LINE_COLUMNS), previous_tail(spark, tail_root, batch_id))
        assigned = assign_owners(all_pieces).persist()
        try:
            emitted, tail, _ = split_closed(assigned, max_tail_pieces)
            emitted.write.mode("overwrite").parquet(batch_folder(output, batch_id))
            tail.write.mode("overwrite").parquet(batch_folder(tail_root, batch_id))
        finally:
            assigned.unpersist()

    return process


def reassembled_stream(lines: DataFrame) -> DataFrame:
    """The line stream prepared for :func:`reassembly_writer` (copies of a record dropped)."""
    return lines.dropDuplicates(RECORD_KEY).select(*LINE_COLUMNS)


def flush_tail(spark: SparkSession, tail_root: str) -> DataFrame:
    """Messages left in the last tail and among parked pieces once the input has ended, by the stored-table rule."""
    left = previous_tail(spark, tail_root, 1 << 62)
    if left is None:
        left = spark.createDataFrame([], PIECE_SCHEMA)
    else:
        left = left.unionByName(_tails(spark, tail_root).filter("parked").select(*PIECE_COLUMNS))
    from_arrays, from_lines = _assemble(assign_owners(left).filter(F.col("settled_upto").isNull()))
    return (
        from_arrays.unionByName(from_lines)
        .filter(is_whole(F.col("message")))
        .select(*OUTPUT_COLUMNS)
    )

"""Whole messages from a stream of producers that send JSON documents a line at a time.

The lines of one broker partition follow each other, so Spark keeps a state for each
partition: the pieces of its open message, and which offsets are settled. A message is
handed on as soon as no piece of it can be missing: from its start to its closing
bracket or to the next start. Lines that belong to no message are handed on too, as such.
Only flags and offsets are looked at here; JSON is parsed by Spark before and after.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorlake.functions.json import field_text, numeric_fields
from sensorlake.functions.times import parse_event_time
from sensorlake.operators.messages import event_time_text
from sensorlake.operators.reassembly import PARTITION_KEY, is_whole, message_texts, pieces
from sensorlake.streaming.sinks import idempotent_writer

NAMES = ["pos", "last_pos", "micros", "piece", "is_start", "is_end", "is_array_line", "settled"]
STATE = "pos array<bigint>, last_pos array<bigint>, micros array<bigint>, piece array<string>, " + ", ".join(f"{x} array<boolean>" for x in NAMES[4:])
GROUPS = "topic string, partition int, first_offset bigint, last_offset bigint, micros bigint, text string, kind string"


# An open message with more pieces than this is given up as lost lines, if offsets come in order.
LONGEST = 100_000


def settle(rows: pd.DataFrame, in_order: bool, ended: bool = False) -> tuple[list[tuple], pd.DataFrame]:
    """What is known for good about one partition's pieces, and the rows to keep.

    The first result has the first and last offset, time, text and kind (``message``,
    ``array`` or ``none``) of each finished group. A kept row is a piece of an open message, one whose
    start may still come, or a settled range. ``in_order`` says that no offset comes
    after a higher one, so a missing one never comes; ``ended`` that nothing comes at all.
    """
    rows = rows.sort_values(["pos", "last_pos"], ascending=[True, False], kind="stable")
    before = np.append(-1, np.maximum.accumulate(rows["last_pos"].to_numpy())[:-1])
    rows = rows[rows["last_pos"].to_numpy() > before]  # copies, and what is settled already
    pos, last, start, end, array, settled = (rows[x].to_numpy() for x in ("pos", "last_pos", "is_start", "is_end", "is_array_line", "settled"))
    place = np.arange(len(rows))
    run = np.cumsum(np.append(True, pos[1:] > last[:-1] + 1))
    owner = np.maximum.accumulate(np.where(start, place, -1))
    closed_at = np.append(-1, np.maximum.accumulate(np.where(end, place, -1))[:-1])
    owned = (owner >= 0) & (closed_at < owner)
    sure = in_order or ended

    done = settled | (~owned & (sure | ((owner >= 0) & (run[owner] == run))))
    starts = np.flatnonzero(start)
    found = [(i, i + 1, "none") for i in np.flatnonzero(done & ~settled)]
    for first, following in zip(starts, [*starts[1:], -1]):
        if settled[first]:
            continue
        stop = first + int(np.count_nonzero(owned[first : following if following >= 0 else None]))
        followed = following >= 0 and (sure or run[following] == run[first])
        endless = in_order and stop - first > LONGEST
        if ended or endless or ((sure or run[stop - 1] == run[first]) and (end[first:stop].any() or followed)):
            done[first:stop] = True
            found.append((first, stop, "array" if array[first] else "message"))
    text, micros = rows["piece"].tolist(), rows["micros"].tolist()
    groups = [(int(pos[a]) // 2, int(last[b - 1]) // 2, micros[a], "\n".join(text[a:b]), kind) for a, b, kind in found]

    own = np.flatnonzero(done)
    apart = np.flatnonzero(np.append(True, (pos[own][1:] > last[own][:-1] + 1) & (not in_order))) if len(own) else own
    ranges = pd.DataFrame({"pos": pos[own][apart], "last_pos": np.append(last[own][apart[1:] - 1], last[own][-1:])})
    ranges = ranges.assign(micros=0, piece="", is_start=True, is_end=True, is_array_line=False, settled=True)
    return groups, pd.concat([rows[~done], ranges])[NAMES]


def grouped(key: tuple, groups: list[tuple]) -> pd.DataFrame:
    columns = ["first_offset", "last_offset", "micros", "text", "kind"]
    made = pd.DataFrame(groups, columns=columns)
    made.insert(0, "topic", key[0])
    made.insert(1, "partition", key[1])
    return made


def line_groups(lines: DataFrame, in_order: bool) -> DataFrame:
    """The stream's finished groups of lines (see :func:`settle`), from a state for each broker partition.

    How many lines one task takes at a time is bounded by the source's trigger options
    (``maxOffsetsPerTrigger``, ``maxFilesPerTrigger``).
    """

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = [*batches]
        if state.exists:
            rows.append(pd.DataFrame(dict(zip(NAMES, state.get))))
        groups, kept = settle(pd.concat(rows)[NAMES], in_order)
        state.update(tuple(kept[x].tolist() for x in NAMES))
        yield grouped(key, groups)

    found = flagged_pieces(lines)
    return found.groupBy(*PARTITION_KEY).applyInPandasWithState(run, GROUPS, STATE, "append", GroupStateTimeout.NoTimeout)


def flagged_pieces(lines: DataFrame) -> DataFrame:
    text = lines.select(*PARTITION_KEY, "offset", "timestamp", F.coalesce(F.col("value").cast("string"), F.lit("")).alias("line"))
    return pieces(text).select(
        *PARTITION_KEY, "pos", "last_pos", F.unix_micros("timestamp").alias("micros"), "piece", "is_start",
        (F.col("is_end") | F.col("is_array_line")).alias("is_end"), "is_array_line", F.lit(False).alias("settled"),
    )


def open_groups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The groups that a stopped stream left open, closed as at the end of the input."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return grouped(key, settle(rows[NAMES], in_order=False, ended=True)[0])

    state = spark.read.format("statestore").load(checkpoint)
    left = state.select("key.*", F.explode(F.arrays_zip(*(F.col(f"value.groupState.{x}").alias(x) for x in NAMES))).alias("row"))
    return left.select(*PARTITION_KEY, "row.*").groupBy(*PARTITION_KEY).applyInPandas(run, GROUPS)


def whole_messages(groups: DataFrame) -> DataFrame:
    """One row for each JSON object that the groups hold, with its place in a one-line array."""
    texts = groups.where("kind <> 'none'").select(
        *PARTITION_KEY, "first_offset", "last_offset", F.timestamp_micros("micros").alias("broker_time"),
        F.posexplode(message_texts(F.col("text"), F.col("kind") == "array")).alias("msg_index", "message"),
    )
    return texts.where(is_whole(F.col("message")))


def lost_lines(groups: DataFrame) -> DataFrame:
    """Groups that hold no message, with their offsets and text."""
    some = F.exists(message_texts(F.col("text"), F.col("kind") == "array"), lambda x: is_whole(x))
    return groups.where((F.col("kind") == "none") | ~F.coalesce(some, F.lit(False))).select(*PARTITION_KEY, "first_offset", "last_offset", "text")


def typed_messages(messages: DataFrame) -> DataFrame:
    """Device, customer, times, format and numeric readings of whole messages."""
    parsed = messages.withColumn("msg", F.parse_json("message"))
    time = event_time_text("msg")
    return parsed.select(
        *PARTITION_KEY, "first_offset", "msg_index", "broker_time",
        F.coalesce(field_text("msg", "$.guid"), field_text("msg", "$.smartmeterID")).alias("device_id"),
        field_text("msg", "$.customerID").alias("customer_id"),
        time.alias("event_time_text"),
        parse_event_time(time).alias("event_time"),
        field_text("msg", "$.payload.format").alias("format"),
        numeric_fields(F.try_variant_get("msg", "$.payload.data", "variant")).alias("readings"),
    )


def message_writer(table: str, rejects: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes a batch's typed messages, and its lines without one aside."""
    to_table, to_rejects = idempotent_writer(table), idempotent_writer(rejects)

    def write(groups: DataFrame, batch_id: int) -> None:
        groups = groups.persist()
        try:
            to_table(typed_messages(whole_messages(groups)), batch_id)
            to_rejects(lost_lines(groups), batch_id)
        finally:
            groups.unpersist()

    return write


def records_of_lines(lines: DataFrame) -> DataFrame:
    """A live stream of lines as broker records of whole messages, which every job takes.

    A record has the offset and time of its first line. Kafka gives the offsets of a
    partition in order, so a gap between them is final.
    """
    groups = line_groups(lines, in_order=True).where("kind <> 'none'")
    texts = message_texts(F.col("text"), F.col("kind") == "array")
    value = F.when(F.col("kind") == "array", F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))).otherwise(texts[0])
    return groups.select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), *PARTITION_KEY,
        F.col("first_offset").alias("offset"), F.timestamp_micros("micros").alias("timestamp"), F.lit(0).alias("timestampType"),
    )

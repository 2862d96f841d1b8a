"""Rebuild whole JSON messages from documents that producers piped a line at a time.

Producers write a JSON array of messages to the console producer, so every
broker record is one *line* of a document. The lines of one document are
consecutive offsets of one partition. Within each (topic, partition), in
offset order:

* a line that alone parses as a JSON array gives one message per element;
* otherwise a line beginning ``},{`` is split after its comma;
* a piece beginning ``{`` or ``[{`` starts a message, which takes the
  following pieces up to the next start; a closing ``]`` line ends it;
* a message counts when its text, without a leading ``[`` and trailing
  commas, ``]`` and white space, parses as one JSON object. White space
  outside strings, Unicode spaces included, is ignored.

Each piece is assigned to the last start before it. The "last start before"
is a running maximum in offset order, computed in two levels so that a busy
partition is never processed by one task: running maxima inside blocks of
``block_size`` offsets, plus the last start of all earlier blocks, taken from
one summary row per block. Copies are removed and rows are clustered by
block in a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.json import STRING_LITERAL, single_value_shape
from sensorlake.functions.text import WHITE_SPACE
from sensorlake.operators.messages import RECORD_KEY

PARTITION_KEY = ["topic", "partition"]
LEAD_SPACE = f"^{WHITE_SPACE}*"
# The end of one message and the start of the next on the same line, up to its brace.
BETWEEN_MESSAGES = rf"^{WHITE_SPACE}*\}}{WHITE_SPACE}*,{WHITE_SPACE}*\{{"


def _compact(text: Column) -> Column:
    """Drop white space outside JSON strings; strings are kept exactly."""
    return F.regexp_replace(text, f"({STRING_LITERAL})|{WHITE_SPACE}+", "$1")


def _one_line_array(line: Column) -> Column:
    """True for a line that alone is one JSON array.

    Only lines beginning with '[' are parsed, so ordinary lines cost one
    prefix test.
    """
    trimmed = F.regexp_replace(line, LEAD_SPACE, "")
    compact = _compact(line)
    parsed = F.try_parse_json(compact).isNotNull() & (single_value_shape(compact) == "array")
    return F.coalesce(F.when(F.startswith(trimmed, F.lit("[")), parsed), F.lit(False))


def pieces(lines: DataFrame) -> DataFrame:
    """Split lines into ordered pieces with start and end flags.

    ``pos`` orders pieces: offset * 2 plus the piece number, as a line
    beginning ``},{`` yields two pieces. ``last_pos`` is the last place that a
    piece takes up: a line of one piece has both of its offset. Narrow: no shuffle.
    """
    split = F.when(
        F.col("line").rlike(BETWEEN_MESSAGES),
        F.array(F.lit("},"), F.regexp_replace(F.col("line"), BETWEEN_MESSAGES, "{")),
    ).otherwise(F.array(F.col("line")))
    carried = ["_block"] if "_block" in lines.columns else []
    exploded = lines.withColumn("_array_line", _one_line_array(F.col("line"))).select(
        *RECORD_KEY,
        *carried,
        "timestamp",
        "_array_line",
        F.size(split).alias("_pieces"),
        F.posexplode(split).alias("_piece_no", "piece"),
    )
    head = F.regexp_replace(F.col("piece"), LEAD_SPACE, "")
    starts = head.rlike(rf"^(\[{WHITE_SPACE}*)?\{{")
    ends = F.regexp_replace(head, WHITE_SPACE, "").rlike(r"^[},]*\],*$")
    return exploded.select(
        *RECORD_KEY,
        *carried,
        "timestamp",
        "piece",
        (F.col("offset") * 2 + F.col("_piece_no")).alias("pos"),
        F.when(F.col("_piece_no") + 1 < F.col("_pieces"), F.col("offset") * 2).otherwise(F.col("offset") * 2 + 1).alias("last_pos"),
        (starts | F.col("_array_line")).alias("is_start"),
        (ends & ~F.col("_array_line")).alias("is_end"),
        F.col("_array_line").alias("is_array_line"),
    )


def _block(block_size: int) -> Column:
    return F.floor(F.col("offset") / F.lit(block_size))


def _last_flags(df: DataFrame, flags: dict[str, str], block_size: int) -> DataFrame:
    """For each ``out: flag``, add ``out``: the largest ``pos`` where ``flag`` holds.

    Starts count from their own row on, ends from the next.

    Rows are clustered by (topic, partition, offset block). Within a block a
    running ``max`` over one window gives the answer; the block's overall
    maximum (same window partition, no further shuffle) is carried to later
    blocks by a window over one row per block.
    """
    if "_block" not in df.columns:
        df = df.withColumn("_block", _block(block_size))
    block = Window.partitionBy(*PARTITION_KEY, "_block")
    for out, flag in flags.items():
        marked = F.when(F.col(flag), F.col("pos"))
        running = block.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1 if flag == "is_end" else 0)
        df = df.withColumn(f"_here_{out}", F.max(marked).over(running)).withColumn(
            f"_block_{out}", F.max(marked).over(block)
        )
    summary = df.groupBy(*PARTITION_KEY, "_block").agg(
        *[F.max(f"_block_{out}").alias(f"_block_{out}") for out in flags]
    )
    before = (
        Window.partitionBy(*PARTITION_KEY).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = summary.select(
        *PARTITION_KEY,
        "_block",
        *[F.max(f"_block_{out}").over(before).alias(f"_earlier_{out}") for out in flags],
    )
    out_df = df.drop(*[f"_block_{out}" for out in flags]).join(earlier, [*PARTITION_KEY, "_block"])
    for out in flags:
        out_df = out_df.withColumn(out, F.coalesce(F.col(f"_here_{out}"), F.col(f"_earlier_{out}")))
    return out_df.drop("_block", *[f"_here_{o}" for o in flags], *[f"_earlier_{o}" for o in flags])


def assign_pieces(lines: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Pieces of the lines with ``owner``: the ``pos`` of their message's start.

    ``owner`` is null for pieces before a partition's first start and for
    pieces after a closing ``]`` line that are not yet in a new message.
    """
    return assign_owners(pieces(lines), block_size)


def assign_owners(p: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Add ``owner`` to pieces made by :func:`pieces` (see :func:`assign_pieces`)."""
    p = _last_flags(p, {"_start": "is_start", "_end": "is_end"}, block_size)
    closed = F.col("_end").isNotNull() & (F.col("_end") >= F.col("_start"))
    owner = F.when(F.col("_start").isNotNull() & ~closed, F.col("_start"))
    return p.withColumn("owner", owner).drop("_start", "_end")


def _message_text(pieces_text: Column) -> Column:
    """Trim framing: a leading '[' and trailing commas, ']' and white space."""
    compact = _compact(pieces_text)
    return F.regexp_replace(F.regexp_replace(compact, r"^\[", ""), r"[,\]]+$", "")


def message_texts(text: Column, one_line_array: Column) -> Column:
    """The messages that a group of lines holds, as JSON text: each element of a one-line array, else one."""
    return F.when(one_line_array, F.from_json(_compact(text), "array<string>")).otherwise(F.array(_message_text(text)))


def _distinct_lines(lines: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Each stored line once, clustered by (topic, partition, offset block).

    The clustering is the one the ordering windows need, and removing
    copies (verbatim rows, so a hash ``distinct``) over columns that include
    the block reuses it, so deduplication and ordering share one shuffle. The ``_block`` column travels with the
    pieces so that the windows see the same clustering column.
    """
    return (
        lines.select(*RECORD_KEY, "timestamp", "value")
        .withColumn("_block", _block(block_size))
        .repartition(*PARTITION_KEY, "_block")
        .distinct()
        .select(*RECORD_KEY, "_block", "timestamp", F.col("value").cast("string").alias("line"))
    )


def is_whole(message: Column) -> Column:
    return F.coalesce(
        F.try_parse_json(message).isNotNull() & (single_value_shape(message) == "object"),
        F.lit(False),
    )


def _assemble(assigned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages from one-line arrays and from grouped pieces (not yet filtered)."""
    from_arrays = (
        assigned.filter(F.col("is_array_line"))
        .select(
            *RECORD_KEY,
            "timestamp",
            "pos",
            F.posexplode(F.from_json(_compact(F.col("piece")), "array<string>")).alias(
                "msg_index", "message"
            ),
        )
        .select(
            "topic",
            "partition",
            F.col("pos").alias("owner"),
            F.col("offset").alias("first_offset"),
            "msg_index",
            F.col("offset").alias("last_offset"),
            F.lit(1).alias("lines"),
            "message",
            F.col("timestamp").alias("first_time"),
        )
    )
    grouped = (
        assigned.filter(F.col("owner").isNotNull() & ~F.col("is_array_line"))
        .groupBy(*PARTITION_KEY, "owner")
        .agg(
            F.array_sort(F.collect_list(F.struct("pos", "piece"))).alias("_pieces"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_distinct("offset").cast("int").alias("lines"),
            F.min_by("timestamp", "pos").alias("first_time"),
        )
    )
    text = _message_text(F.array_join(F.transform(F.col("_pieces"), lambda x: x["piece"]), "\n"))
    from_lines = grouped.select(
        *PARTITION_KEY,
        "owner",
        "first_offset",
        F.lit(0).alias("msg_index"),
        "last_offset",
        "lines",
        text.alias("message"),
        "first_time",
    )
    return from_arrays, from_lines


def reassemble(lines: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Whole messages rebuilt from line records (Kafka columns, one line per record).

    Returns topic, partition, first_offset, msg_index, last_offset, lines,
    message (compact JSON text) and first_time (broker time of the first line).
    Each message's pieces are gathered by one ``collect_list`` per message,
    which holds the few lines of one document element.
    """
    assigned = assign_pieces(_distinct_lines(lines, block_size), block_size)
    from_arrays, from_lines = _assemble(assigned)
    return (
        from_arrays.unionByName(from_lines)
        .filter(is_whole(F.col("message")))
        .drop("owner")
    )


def unassembled_fragments(lines: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Lines that belong to no counted message, with their offsets and text.

    These are lines before a partition's first start, lines after a closing
    bracket, and the lines of messages that do not parse (cut off at the end
    of a partition, truncated or otherwise broken).
    """
    assigned = assign_pieces(_distinct_lines(lines, block_size), block_size)
    from_arrays, from_lines = _assemble(assigned)
    counted_owners = (
        from_arrays.unionByName(from_lines)
        .filter(is_whole(F.col("message")))
        .select(*PARTITION_KEY, "owner")
        .distinct()
    )
    used_lines = assigned.join(counted_owners, [*PARTITION_KEY, "owner"], "left_semi").select(
        *RECORD_KEY
    )
    return (
        assigned.select(*RECORD_KEY, F.col("piece"), "pos")
        .join(used_lines.distinct(), RECORD_KEY, "left_anti")
        .groupBy(*RECORD_KEY)
        .agg(F.array_join(F.array_sort(F.collect_list(F.struct("pos", "piece"))).getField("piece"), "").alias("line"))
    )

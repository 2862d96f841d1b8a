"""Chat transcripts as training text, with a loss mask, attachments and an exact way back.

A message is a list of typed parts. Text parts are written as they are but for one
rule: ``<|`` becomes ``<||``. All control strings are ``<|`` and a letter, so none can
arise from what people write, and the rule can be undone. Image, audio and document
parts become placeholders in their place; what they refer to, and how many tokens
each will take, is kept beside the text. Everything is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
#: Tokens for a unit of size: an image's patches, an audio clip's seconds, a document's pages.
TOKENS = {"image": 1.0, "audio": 25.0, "document": 600.0}


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def text_part(text: Column) -> Column:
    """The parts of a message that is only text; a null text counts as an empty one."""
    part = F.struct(
        F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("size"),
    )
    return F.array(part)


def written(parts: Column) -> Column:
    """The parts in order: texts escaped, others as placeholders; a kind that isn't known counts as a document.

    Where ``<`` ends one text and ``|`` begins the next, the rule for ``<|`` holds across them.
    """
    def write(part: Column) -> Column:
        return F.when(part["kind"] == "text", escaped(F.coalesce(part["text"], F.lit("")))).otherwise(
            F.concat(F.lit("<|"), F.when(part["kind"].isin(*TOKENS), part["kind"]).otherwise("document"), F.lit("|>"))
        )

    def add(text: Column, part: Column) -> Column:
        between = F.when(F.endswith(text, F.lit("<")) & F.startswith(part, F.lit("|")), "|").otherwise("")
        return F.concat(text, between, part)

    return F.coalesce(F.aggregate(F.transform(parts, write), F.lit(""), add), F.lit(""))


def attached(parts: Column) -> Column:
    """Kind, reference and token count of the parts that aren't text, in order."""
    rate = F.create_map(*(F.lit(x) for pair in TOKENS.items() for x in pair))
    others = F.filter(F.coalesce(parts, F.array()), lambda part: ~part["kind"].eqNullSafe("text"))
    return F.transform(others, lambda part: F.struct(
        part["kind"].alias("kind"), part["ref"].alias("ref"),
        F.ceil(F.coalesce(part["size"], F.lit(1.0)) * F.coalesce(rate[part["kind"]], F.lit(TOKENS["document"]))).alias("tokens"),
    ))


def format_conversations(
    messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", learnt: str = "assistant"
) -> DataFrame:
    """One row for each conversation: ``key``, ``formatted``, ``loss_mask``, ``attachments`` and ``n_turns``.

    ``parts`` is an array of structs of kind, text, ref and size. Messages stand by
    ``turn``, those without one first; ties stand by role, then content, and repeated
    rows are kept. ``loss_mask`` has the start and length, in characters, of each
    message of the role ``learnt``. A conversation is one text, so it has to fit a row.
    """
    piece = messages.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        written(F.col(parts)).alias("content"), attached(F.col(parts)).alias("attached"),
    ).withColumn("head", F.concat(F.lit(ROLE), escaped(F.col("role")), F.lit(TEXT)))
    order = Window.partitionBy("key").orderBy("turn", "role", "content")
    length = F.char_length("head") + F.char_length("content") + len(END)
    placed = piece.withColumn("place", F.row_number().over(order)).withColumn(
        "start", F.sum(length.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END) - F.char_length("content")
    )
    rows = placed.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.concat("head", "content", F.lit(END)).alias("text"), (F.col("role") == learnt).alias("learnt"),
        "start", F.char_length("content").cast("long").alias("length"), "attached",
    ))).alias("rows"))
    mask = F.transform(F.filter("rows", lambda x: x["learnt"]), lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length")))
    return rows.select(
        F.col("key").alias(key), F.array_join("rows.text", "").alias("formatted"), mask.alias("loss_mask"),
        F.flatten("rows.attached").alias("attachments"), F.size("rows").cast("long").alias("n_turns"),
    )


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation: structs of role and text, placeholders left in the texts."""
    pieces = F.filter(F.split(formatted, r"<\|role\|>"), lambda _, i: i > 0)
    return F.transform(pieces, lambda x: F.struct(
        unescaped(F.substring_index(x, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(x, TEXT, -1), END, 1)).alias("text"),
    ))


def read_learnt(formatted: Column, mask: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(mask, lambda x: unescaped(F.substr(formatted, (x["start"] + 1).cast("int"), x["length"].cast("int"))))


def transcripts(messages: DataFrame) -> DataFrame:
    """Formats text-only messages (``conv_id``, ``turn``, ``role``, ``text``) and digests what can be read back from the result."""
    held = format_conversations(messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    read = held.select("conv_id", "n_turns", turns.alias("turns"), F.array_join(read_learnt(F.col("formatted"), F.col("loss_mask")), "").alias("learnt"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", "n_turns", F.sha2(F.col("turns").cast("binary"), 256).alias("turns_sha256"), F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )

"""Byte-level byte-pair encoding of texts of any length in overlapping chunks, and decoding.

A long text is cut into chunks that overlap, and Spark deals these out to be
pre-tokenised. A chunk begins anywhere, perhaps within a word, but its pre-tokens soon
end where those of the chunk before it do, and agree from there on. At such a
place the text is divided, and the pieces are encoded one by one. Token bytes are
joined to decode; they need not be whole characters until then.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

#: How the vocabulary cuts a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PRE_TOKENS = regex.compile(PATTERN)
#: What ends this near the end of a cut text could end elsewhere in the whole one: the pattern looks up to 3 characters ahead.
AHEAD = 3
#: White space to Python, but not to the pattern.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def merge_ranks(definition: str) -> dict[bytes, int]:
    """The bytes of each token with its id, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(i) for token, i in map(str.split, definition.splitlines())}


@lru_cache(2)
def encoding(definition: str) -> tiktoken.Encoding:
    """One encoder for each vocabulary and Python worker, kept between tasks."""
    return tiktoken.Encoding("chunks", pat_str=PATTERN, mergeable_ranks=merge_ranks(definition), special_tokens={})


@lru_cache(2)
def token_bytes(definition: str) -> np.ndarray:
    """The bytes of each id, at its place."""
    ranks = merge_ranks(definition)
    found = np.full(max(ranks.values()) + 1, b"", object)
    for token, i in ranks.items():
        found[i] = token
    return found


def divides(text: str, at: int) -> bool:
    """True where both sides of a pre-token's end can be encoded apart: after a word and before white space.

    White space before the place would be cut otherwise at the end of a text, and which of the
    newest characters are letters differs between the libraries.
    """
    return 0 < at < len(text) and not text[at - 1].isspace() and text[at].isspace() and text[at] not in SEPARATORS


def ends(text: str) -> list[int]:
    """Where the pre-tokens of a text end, itself begun at 0."""
    return [0, *accumulate(map(len, PRE_TOKENS.findall(text)))]


def dividing_ends(text: str, size: int) -> list[int]:
    """Places after ``size``, counted from there, where a text that goes on can be divided."""
    return [x - size for x in ends(text) if size <= x <= len(text) - AHEAD and divides(text, x)]


def chunks(text: str, size: int, overlap: int) -> list[str]:
    return [text[at : at + size + overlap] for at in range(0, max(len(text), 1), size)]


def pieces(parts: list[str], heads: list[list[int]], tails: list[list[int]], size: int, overlap: int) -> Iterator[str]:
    """The whole text of some chunks, divided where the pre-tokens of each two neighbours first end together.

    ``heads`` has the ends in each chunk's beginning and ``tails`` those in its overlap with
    the next. Where two neighbours never meet, as in a very long word, the text
    isn't divided, and the next overlap is pre-tokenised again from the last sure place.
    """
    text = "".join([x[:size] for x in parts])
    start, sure = 0, True
    for border, own, head in zip(range(size, len(text), size), tails, heads[1:]):
        if not sure:
            own = dividing_ends(text[start : border + overlap], border - start)
        met = min(set(own).intersection(head), default=None)
        sure = met is not None
        if sure:
            yield text[start : border + met]
            start = border + met
    yield text[start:]


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A column of lists from one array for each row."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*values, np.zeros(0, np.int32)]).astype(np.int32), kind))


def mapped(rows: DataFrame, last: str, function, new: str, keep: list[str]) -> DataFrame:
    """``keep`` columns, and those that ``function`` makes as Arrow columns of the column ``last``, a few rows at a time."""
    added = StructType.fromDDL(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *function(batch.column(len(keep)))], names=[*keep, *added.names])

    return rows.select(*keep, last).mapInArrow(run, StructType([*(rows.schema[x] for x in keep), *added]))


def encode(documents: DataFrame, definition: str, key: str = "doc_id", text: str = "text", size: int = 1 << 14, overlap: int = 1 << 10) -> DataFrame:
    """``key`` and ``ids``, an array of int, of every row's whole text.

    ``definition`` is the text of a file of merge ranks. A null or empty text has no ids.
    Rows that repeat are encoded each for itself, also if they share a key, and an
    empty table gives an empty one; other columns play no part. Texts longer than ``size``
    characters are cut into chunks of that size, which go on for ``overlap`` more; the
    ids don't depend on either.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encoded(texts: list) -> list[pa.Array]:
        own = encoding(shared.value)
        return [lists([own.encode_to_numpy(x or "", disallowed_special=()) for x in texts.to_pylist()], pa.int32())]

    def cut(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([chunks(x, size, overlap) for x in texts.to_pylist()], pa.list_(pa.string()))]

    def pre_tokenised(parts: pa.Array) -> list[pa.Array]:
        found = parts.to_pylist()
        heads = [[x for x in ends(part[: overlap + AHEAD]) if x <= overlap] for part in found]
        return [parts, lists(heads, pa.int32()), lists([dividing_ends(x, size) for x in found], pa.int32())]

    def stitched(rows: pa.Array) -> list[pa.Array]:
        own, found = encoding(shared.value), []
        for parts in rows.to_pylist():
            columns = ([x[name] for x in parts] for name in ("part", "heads", "tails"))
            found.append(np.concatenate([own.encode_to_numpy(x, disallowed_special=()) for x in pieces(*columns, size, overlap)]))
        return [lists(found, pa.int32())]

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    long = F.coalesce(F.length("text") > size, F.lit(False))
    short = mapped(rows.where(~long), "text", encoded, "ids array<int>", ["key"])
    parts = mapped(rows.where(long).withColumn("row", F.monotonically_increasing_id()), "text", cut, "parts array<string>", ["key", "row"])
    dealt = parts.select("key", "row", F.posexplode("parts").alias("n", "part")).repartition("row", "n")
    known = mapped(dealt, "part", pre_tokenised, "part string, heads array<int>, tails array<int>", ["key", "row", "n"])
    gathered = known.groupBy("row").agg(F.first("key").alias("key"), F.array_sort(F.collect_list(F.struct("n", "part", "heads", "tails"))).alias("parts"))
    whole = mapped(gathered, "parts", stitched, "ids array<int>", ["key"])
    return short.unionByName(whole).withColumnRenamed("key", key)


def decode(encoded: DataFrame, definition: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and the ``decoded`` bytes of every row; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decoded(rows: pa.Array) -> list[pa.Array]:
        tokens = token_bytes(shared.value)[rows.flatten().to_numpy(zero_copy_only=False)]
        stops = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return [rows, pa.array([b"".join(tokens[a:b]) for a, b in zip([0, *stops], stops)], pa.binary())]

    return mapped(encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids")), "ids", decoded, "ids array<int>, decoded binary", ["key"]).withColumnRenamed("key", key)

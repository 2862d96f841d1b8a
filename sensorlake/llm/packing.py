"""Packs documents into training sequences of like content, by lexical retrieval.

Documents become token ids and are put in order of their most telling terms, so that
those which share rare terms stand together; this order is cut into shards of even
size. A shard holds a BM25 inverted index of its documents, weighted by token
frequencies over all documents. Each seed document opens a sequence and asks the index for the unused
documents nearest to it, which fill the sequence in that order. The place that is
left, where no whole document fits, takes the beginning of the nearest one.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, functions as F

from sensorlake.llm.batches import map_column
from sensorlake.llm.bpe import byte_letters

#: How byte-level vocabularies cut a text before merging; white space gives way to a space before the next word.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
PATTERN = WORDS + r"|\s+(?!\S)|\s+"
#: The same for texts without longer white space, or two at the end or before a special token, where no looking ahead is needed, which is faster.
SHORT_PATTERN = WORDS + r"|\s"
SATURATION, BY_LENGTH = 1.2, 0.75


class ByteCodec:
    """Encodes with a byte-level BPE vocabulary whose words begin with their space; ids have 16 bits."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        special = {x["content"]: x["id"] for x in model["added_tokens"]}
        ranks = {bytes(byte[x] for x in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.long, self.short = (tiktoken.Encoding("documents", pat_str=x, mergeable_ranks=ranks, special_tokens=special) for x in (PATTERN, SHORT_PATTERN))
        ends = "|".join(["\\Z", *map(re.escape, special)])
        self.has_long = re.compile(rf"\s\s(?:\s|{ends})").search

    def encode(self, text: str) -> bytes:
        own = self.long if self.has_long(text) else self.short
        return own.encode_to_numpy(text, allowed_special="all").astype("<u2").tobytes()


@lru_cache(2)
def codec(definition: str) -> ByteCodec:
    return ByteCodec(definition)


def tokenize(documents: DataFrame, definition: str, end: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, 16 bits each, of every row's whole text and the id ``end`` after it; a null text counts as empty."""
    shared, last = documents.sparkSession.sparkContext.broadcast(definition), np.uint16(end).tobytes()
    return map_column(documents, text, [key], lambda texts: {"ids": [codec(shared.value).encode(x or "") + last for x in texts]}, "ids binary")


def rarity(tokenized: DataFrame) -> tuple[np.ndarray, int, float]:
    """BM25's weight of each token id over all documents, 0 for those in most of them; documents and their mean length."""

    def run(batches):
        for batch in batches:
            found = [np.unique(np.frombuffer(x, "<u2")) for x in batch.column(0).to_pylist()]
            n = np.bincount(np.concatenate(found), minlength=1 << 16)
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(n[at].astype(np.int64))], names=["id", "n"])

    sums = tokenized.select("ids").mapInArrow(run, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    many, length = tokenized.agg(F.count("*"), F.coalesce(F.avg(F.octet_length("ids") / 2), F.lit(1.0))).first()
    n = np.zeros(1 << 16)
    n[sums["id"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
    return np.maximum(np.log((many - n + 0.5) / (n + 0.5)), 0), many, length


def by_content(tokenized: DataFrame, weights: np.ndarray, most: float) -> DataFrame:
    """``key``, ``ids`` and ``place``: a document's three most telling terms of a weight up to ``most``, then a digest of its key.

    Documents of like content are near each other in the order of ``place``, and a large
    group with the same terms can still be divided.
    """
    shared = tokenized.sparkSession.sparkContext.broadcast(np.where(weights <= most, weights, 0.0))

    def place(ids: bytes) -> int:
        terms, n = np.unique(np.frombuffer(ids, "<u2"), return_counts=True)
        value = shared.value[terms] * n / (n + SATURATION)
        first, second, third = [*terms[np.argsort(-value, kind="stable")[:3]].tolist(), 0, 0][:3]
        return first << 47 | second << 31 | third << 15

    placed = map_column(tokenized.withColumn("own", F.col("ids")), "own", ["key", "ids"], lambda rows: {"place": [place(x) for x in rows]}, "place bigint")
    return placed.withColumn("place", F.col("place") + F.pmod(F.xxhash64("key"), F.lit(1 << 15)))


class Index:
    """A BM25 inverted index of some documents: for each token a row with its weight in every document."""

    def __init__(self, ids: list[np.ndarray], weights: np.ndarray, mean: float):
        found = [np.unique(x, return_counts=True) for x in ids]
        telling = [weights[x] > 0 for x, _ in found]
        found = [(x[keep], n[keep]) for (x, n), keep in zip(found, telling)]
        tokens, places = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
        self.terms = np.split(places, np.cumsum([len(x) for x, _ in found])[:-1])
        self.weights = np.zeros((len(tokens), len(ids)), np.float32)
        for i, ((token, n), own) in enumerate(zip(found, ids)):
            self.weights[self.terms[i], i] = weights[token] * n * (SATURATION + 1) / (n + SATURATION * (1 - BY_LENGTH + BY_LENGTH * len(own) / mean))

    def nearest(self, document: int) -> np.ndarray:
        """All documents of the index, those most like this one first."""
        return np.argsort(-self.weights[self.terms[document]].sum(axis=0), kind="stable")


def pack_shard(ids: list[np.ndarray], weights: np.ndarray, mean: float, window: int, least: int) -> list[tuple[int, int, int, int, int]]:
    """Document, start, length, sequence and offset of the pieces that the documents are cut into."""
    pieces, sequence = [], 0
    start, rest = np.zeros(len(ids), np.int64), np.array([len(x) for x in ids])
    for i, length in enumerate(rest):
        for at in range(0, length - window + 1, window):
            pieces.append((i, at, window, sequence, 0))
            sequence += 1
    start, rest = rest // window * window, rest % window
    index = Index(ids, weights, mean)
    for seed in np.argsort(-rest, kind="stable"):
        if not rest[seed]:
            continue
        room = window

        def put(i: int, length: int) -> None:
            nonlocal room
            pieces.append((i, int(start[i]), length, sequence, window - room))
            start[i] += length
            rest[i] -= length
            room -= length

        put(int(seed), int(rest[seed]))
        near = index.nearest(seed)
        near = near[rest[near] > 0]
        for i in near:
            if rest[i] <= room:
                put(int(i), int(rest[i]))
        left = near[rest[near] > 0]
        if room >= least and len(left):
            put(int(left[0]), room)
        sequence += 1
    return pieces


def pack(tokenized: DataFrame, window: int = 2048, least: int = 32, shard: int = 256, key: str = "doc_id") -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of ``window`` ids at most.

    ``key``, ``start`` (the document's ids before the piece), ``length``, ``ids`` (16 bits
    each), ``doc_tokens``, ``sequence_id`` and ``offset``. Every id lies in one piece. A
    sequence ends up to ``least`` ids short of the window, but for the last one of each
    shard of ``shard`` documents. Rows that share a key are documents of their own.
    """
    tokenized = tokenized.select(F.col(key).alias("key"), "ids").persist(StorageLevel.DISK_ONLY)
    weights, many, mean = rarity(tokenized)
    shared = tokenized.sparkSession.sparkContext.broadcast(weights)

    def packed(rows: pa.Table, number: int) -> pa.RecordBatch:
        ids = [np.frombuffer(x, "<u2") for x in rows["ids"].to_pylist()]
        place, start, length, sequence, offset = np.array(pack_shard(ids, shared.value, mean, window, least)).T
        return pa.table({
            key: rows["key"].take(pa.array(place)), "start": start, "length": length,
            "ids": pa.array([ids[i][a : a + n].tobytes() for i, a, n in zip(place, start, length)], pa.binary()),
            "doc_tokens": np.array([len(x) for x in ids])[place], "sequence_id": sequence + (number << 32), "offset": offset,
        }).combine_chunks().to_batches()[0]

    def run(batches):
        number, waiting = TaskContext.get().partitionId() << 16, []
        for batch in batches:
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting)
            whole = len(rows) // shard * shard
            for at in range(0, whole, shard):
                yield packed(rows.slice(at, shard), number)
                number += 1
            waiting = rows.slice(whole).to_batches()
        if waiting:
            yield packed(pa.Table.from_batches(waiting), number)

    # Terms of fewer documents than a shard holds would scatter what belongs together.
    most = float(np.log((max(many - shard, 0) + 0.5) / (shard + 0.5))) + 1e-9
    ordered = by_content(tokenized, weights, most).repartitionByRange("place").sortWithinPartitions("place", "key")
    schema = f"{key} {tokenized.schema['key'].dataType.simpleString()}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return ordered.select("key", "ids").mapInArrow(run, schema)


def checksums(pieces: DataFrame, ids: str = "ids") -> DataFrame:
    """The pieces with ``ids_crc32``, the CRC-32 of their ids as little-endian numbers of 32 bits, in place of the ids."""
    others = [x for x in pieces.columns if x != ids]
    return map_column(pieces, ids, others, lambda rows: {"ids_crc32": [crc32(np.frombuffer(x, "<u2").astype("<u4")) for x in rows]}, "ids_crc32 bigint")

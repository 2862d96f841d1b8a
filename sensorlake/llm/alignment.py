"""How the tokens of two tokenizers lie over each other, and how common each pair of them is in a corpus.

``align`` cuts every text where tokens of both sides end together; tokens within one
such group are linked. ``count_links`` counts in how many documents each pair of ids
is linked, by external spill counting: the pairs of many documents are sorted by the first
side's id, divided by radix into parts and compressed into runs; a k-way merge of
the runs of a part counts its pairs. As all pairs of a first-side id follow each other,
their greatest count is known at once, and each run hands the counts back to its documents.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from sensorlake.llm.bpe import byte_letters, portions
from sensorlake.llm.chunk_bpe import PATTERN, lists
from sensorlake.session import scratch_path

SPACE = "▁"  # how pieces write a space
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, a_ids array<int>, b_ids array<int>, times array<int>"


class ByteLevel:
    """A byte-level BPE vocabulary from the JSON text of a ``tokenizers`` file; special tokens are plain text to it."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        special = {x["content"] for x in model["added_tokens"]}
        ranks = {bytes(byte[x] for x in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("alignment", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + x, disallowed_special=()) for x in texts]


class Pieces:
    """A ``sentencepiece`` model, from the bytes of its file; it puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        found = [self.bytes_of(i) for i in range(self.model.get_piece_size())]
        self.bytes, self.lengths = np.array(found, object), np.array(list(map(len, found)))

    def bytes_of(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.int64) for x in self.model.encode(texts, num_threads=1)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.bytes[ids])


@lru_cache(2)
def tokenizers(definition: str, model: bytes) -> tuple[ByteLevel, Pieces]:
    """Both sides, kept between the tasks of a Python worker."""
    return ByteLevel(definition), Pieces(model)


def starts(counts: np.ndarray) -> np.ndarray:
    """How many there are before each."""
    return np.cumsum(counts) - counts


def distinct(group: np.ndarray, ids: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of the different ids in each group, and how many of them each group has."""
    found, n = np.unique(group << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, n, np.bincount(found >> 32, minlength=groups)


def linked_ids(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, groups: int) -> tuple[np.ndarray, ...]:
    """Group, both ids and number of the links of each group, every pair of its ids once."""
    group, ids, n, many = distinct(of_a, a, groups)
    _, other_ids, other_n, other_many = distinct(of_b, b, groups)
    each = other_many[group]
    one = np.repeat(np.arange(len(group)), each)
    other = np.arange(len(one)) - np.repeat(starts(each) - starts(other_many)[group], each)
    return group[one], ids[one], other_ids[other], n[one] * other_n[other]


def written(ids: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of each id and its separator as bytes one after another, and how many bytes each takes."""
    width = len(str(ids.max(initial=0)))
    letters, shown = np.empty((len(ids), width + 1), np.uint8), np.ones((len(ids), width + 1), bool)
    letters[:, width] = separators
    for i, power in enumerate(10 ** np.arange(width - 1, -1, -1)):
        letters[:, i] = ids // power % 10 + ord("0")
        shown[:, i] = (ids >= power) | (power == 1)
    return letters[shown], shown.sum(axis=1)


def align_texts(texts: list[str], first: ByteLevel, second: Pieces) -> list[tuple]:
    """A row of the columns ``ALIGNED`` for each text, none of them empty."""
    found_b = second.encode(texts)
    same = [second.decode(ids) == (" " + text).encode() for ids, text in zip(found_b, texts)]
    own = [i for i, x in enumerate(same) if x]
    rows = [(0, 0, 0, 0, "", [], [], [])] * len(texts)
    if not own:
        return rows
    found_a, found_b = first.encode([texts[i] for i in own]), [found_b[i] for i in own]
    a, b = (np.concatenate(x).astype(np.int64) for x in (found_a, found_b))
    n_a, n_b = (np.array(list(map(len, x))) for x in (found_a, found_b))
    # Both sides spell the same bytes, so places in all texts together are places in each.
    ends_a, ends_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
    at = np.searchsorted(ends_b, ends_a)
    both_a, both_b = ends_b[at] == ends_a, np.zeros(len(b), bool)
    both_b[at[both_a]] = True
    of_a, of_b, groups = starts(both_a), starts(both_b), int(both_a.sum())
    in_a, in_b = np.bincount(of_a, minlength=groups), np.bincount(of_b, minlength=groups)

    ids, separators = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.int64)
    for side, other, place, both, end in ((a, starts(in_b)[of_a], np.arange(len(a)), both_a, "|"), (b, np.cumsum(in_a)[of_b], np.arange(len(b)), both_b, ";")):
        ids[place + other], separators[place + other] = side, np.where(both, ord(end), ord(","))
    letters, sizes = written(ids, separators)
    letters, stops = letters.tobytes(), np.cumsum(sizes)[np.cumsum(n_a + n_b) - 1].tolist()

    last = np.cumsum(both_a)[np.cumsum(n_a) - 1]  # groups up to the end of each text
    n_groups = np.diff(last, prepend=0)
    n_links = np.add.reduceat(in_a * in_b, starts(n_groups))
    group, one, other, times = linked_ids(a, b, of_a, of_b, groups)
    text = np.repeat(np.arange(len(own)), n_groups)[group]
    key = (text * len(first.lengths) + one) * len(second.lengths) + other
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=-1))
    times, text, one, other = np.add.reduceat(times[order], new), text[order[new]], one[order[new]], other[order[new]]
    cuts = np.searchsorted(text, np.arange(1, len(own)))
    columns = zip(own, n_a, n_b, n_groups, n_links, [0, *stops], stops, *(np.split(x, cuts) for x in (one, other, times)))
    for i, many_a, many_b, many, links, start, stop, *pairs in columns:
        rows[i] = (many_a, many_b, many, links, letters[start : stop - 1].decode(), *pairs)
    return rows


def align(documents: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the alignment of both sides' tokens over a space and every row's whole text.

    ``definition`` is the JSON text of a byte-level BPE vocabulary, ``model`` the content of
    a ``sentencepiece`` file. ``groups`` has the ids of each group of tokens as text: the first
    side's, ``|``, the second side's, and ``;`` between groups. ``a_ids``, ``b_ids`` and ``times``
    list the different pairs of linked ids and how often each is linked. Texts that are
    null or empty, or that the second side can't spell byte for byte, have no tokens.
    Rows that repeat are aligned each for itself; an empty table gives an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast((definition, model))
    new = StructType.fromDDL(ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = tokenizers(*shared.value)
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            at = 0
            for texts in portions([x or "" for x in batch.column(1).to_pylist()], size=250_000):
                full = [x for x in texts if x]
                found = iter(align_texts(full, *sides))
                rows = [next(found) if x else (0, 0, 0, 0, "", [], [], []) for x in texts]
                *plain, a, b, times = zip(*rows)
                columns = [*(pa.array(x, pa.int64()) for x in plain[:4]), pa.array(plain[4], pa.string()), *(lists(x, pa.int32()) for x in (a, b, times))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *columns], names=[key, *new.names])
                at += len(texts)

    return documents.select(key, text).mapInArrow(run, StructType([documents.schema[key], *new]))


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers of equal length, compressed."""
    return zstandard.compress(np.concatenate([x.astype(np.int64) for x in columns]).tobytes())


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64).reshape(columns, -1)


def runs_of(place: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """For each part, its pairs in order with their number of documents, and these documents with their numbers of links."""
    order = np.lexsort((place, b, a, a % parts))
    pair, place, times = (a << 32 | b)[order], place[order], times[order]
    for part, members in zip(range(parts), np.split(np.arange(len(pair)), np.searchsorted(a[order] % parts, np.arange(1, parts)))):
        if len(members):
            pairs, n = np.unique(pair[members], return_counts=True)
            yield part, packed(np.diff(pairs, prepend=0), n), packed(place[members], times[members])


def merge_runs(rows: pa.Table) -> pa.Table:
    """One run of all pairs of some runs of a part, with their numbers of documents added up."""

    def entries(data: bytes) -> Iterator[tuple[int, int]]:
        steps, n = unpacked(data, 2)
        return zip(np.cumsum(steps).tolist(), n.tolist())

    merged = heapq.merge(*map(entries, rows["pairs"].to_pylist()))
    found = np.array([(pair, sum(n for _, n in own)) for pair, own in groupby(merged, itemgetter(0))], np.int64)
    return pa.table({"part": rows["part"][:1], "run": rows["merged"][:1], "pairs": pa.array([packed(np.diff(found[:, 0], prepend=0), found[:, 1])], pa.binary())})


def hand_back(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """What the counts of a part's pairs add up to for the documents of some of its runs."""
    steps, n = unpacked(counts["pairs"][0].as_py(), 2)
    every = np.cumsum(steps)
    new = np.flatnonzero(np.diff(every >> 32, prepend=-1))
    best = n == np.repeat(np.maximum.reduceat(n, new), np.diff(new, append=len(n)))
    found = []
    for run, pairs, documents in zip(rows["run"].to_pylist(), rows["pairs"].to_pylist(), rows["documents"].to_pylist()):
        steps, many = unpacked(pairs, 2)
        place, times = unpacked(documents, 2)
        at = np.repeat(np.searchsorted(every, np.cumsum(steps)), many)
        sums = np.zeros((2, place.max() + 1), np.int64)
        np.add.at(sums[0], place, times * n[at])
        np.add.at(sums[1], place, times * best[at])
        own = np.flatnonzero(sums[0])
        found.append(pa.table({"run": np.full(len(own), run), "place": own, "count_sum": sums[0][own], "n_best": sums[1][own]}))
    return pa.concat_tables(found)


def count_links(aligned: DataFrame, parts: int = 16, size: int = 1 << 20, fan_in: int = 64) -> DataFrame:
    """The columns of ``aligned`` but its lists of pairs, and what the pairs' counts over all documents add up to.

    A pair's count is the number of rows that link it. ``count_sum`` adds up the count of
    every link of a row; ``n_best`` is how many of its links have the highest count of
    any pair with their first-side id, ties included. Rows without links have 0. A run
    holds about ``size`` pairs of its documents, a task merges about ``fan_in`` runs at a time.
    """
    spark = aligned.sparkSession
    pairs = ["a_ids", "b_ids", "times"]
    kept = [aligned.schema[x] for x in aligned.columns if x not in pairs]
    stored = StructType([*kept, *StructType.fromDDL("run bigint, place bigint, part int, pairs binary, documents binary")])

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, run, place, held, many = TaskContext.get().partitionId() << 32, 0, 0, [], 0

        def finished() -> pa.RecordBatch:
            columns = zip(*runs_of(*(np.concatenate(x).astype(np.int64) for x in zip(*held)), parts))
            part, own, documents = map(list, columns)
            none = [pa.nulls(len(part), x) for x in kinds]
            return pa.RecordBatch.from_arrays(
                [*none, pa.array([first + run] * len(part), pa.int64()), pa.nulls(len(part), pa.int64()), pa.array(part, pa.int32()), pa.array(own, pa.binary()), pa.array(documents, pa.binary())], names=stored.names
            )

        for batch in batches:
            columns, n = batch.columns[: len(kept)], batch.num_rows
            kinds = [x.type for x in columns]
            lengths = batch.column(len(kept)).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            held.append((np.repeat(np.arange(place, place + n), lengths), *(x.flatten().to_numpy(zero_copy_only=False) for x in batch.columns[len(kept) :])))
            many += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([first + run] * n, pa.int64()), pa.array(range(place, place + n), pa.int64()), *(pa.nulls(n, x) for x in (pa.int32(), pa.binary(), pa.binary()))], names=stored.names
            )
            place += n
            if many >= size:
                yield finished()
                run, place, held, many = run + 1, 0, [], 0
        if many:
            yield finished()

    path = scratch_path(spark, "links")
    aligned.select(*(x.name for x in kept), *pairs).mapInArrow(spill, stored).write.parquet(path)
    table = spark.read.schema(stored).parquet(path)
    runs = table.where(F.col("part").isNotNull()).select("run", "part", "pairs", "documents")
    groups = first_groups = max(1, -(-runs.select("run").distinct().count() // fan_in))
    counts = runs.select("part", "run", "pairs")
    while True:
        merged = counts.withColumn("merged", F.pmod(F.xxhash64("run"), F.lit(groups)))
        counts = merged.groupBy("part", "merged").applyInArrow(merge_runs, "part int, run bigint, pairs binary")
        if groups == 1:
            break
        groups = -(-groups // fan_in)
    # Each group of runs gets its own copy of the part's counts, so that no part is one task's work.
    copies = counts.select("part", "pairs", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(first_groups - 1).cast("bigint"))).alias("share"))
    shared = runs.withColumn("share", F.pmod(F.xxhash64("run"), F.lit(first_groups)))
    given = shared.groupBy("part", "share").cogroup(copies.groupBy("part", "share")).applyInArrow(hand_back_if_any, "run bigint, place bigint, count_sum bigint, n_best bigint")
    sums = given.groupBy("run", "place").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    documents = table.where(F.col("part").isNull()).select(*(x.name for x in kept), "run", "place")
    return documents.join(sums, ["run", "place"], "left").select(*(x.name for x in kept), *(F.coalesce(x, F.lit(0)).alias(x) for x in ("n_best", "count_sum")))


def hand_back_if_any(rows: pa.Table, counts: pa.Table) -> pa.Table:
    if len(rows):
        return hand_back(rows, counts)
    return pa.table({x: pa.array([], pa.int64()) for x in ("run", "place", "count_sum", "n_best")})

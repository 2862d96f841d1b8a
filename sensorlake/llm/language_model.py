"""Log probabilities of whole texts under a log-bilinear neural language model.

Every token above a count threshold has two vectors of its own, one for what follows it
and one for what it follows. The most frequent tokens are classes by themselves, the
others with vectors form a class, and all rarer ones another. Vectors of classes come from
noise-contrastive estimation on the class pairs of all training texts; as these are counted, the
noise is taken as its exact expectation. Every other token starts from its class and takes half a
Newton step on the same objective, for which sums over all its neighbours are enough.

A token's probability goes down a hierarchy: its class, its group of some hundred tokens in the
class, itself. Each step is a softmax, found with batched matrix products, so all probabilities
after a token sum to 1. A rare token has its share of the counts in its class, and unseen
tokens together the share that Good and Turing's estimate leaves them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from sensorlake.llm.batches import Remembered, map_column
from sensorlake.session import scratch_path

FREQUENT = 512  # tokens that are classes of their own
OTHERS, RARE = FREQUENT, FREQUENT + 1  # the classes of other tokens with vectors, and of those without
CLASSES = FREQUENT + 2
WIDTH = 16
GROUP = 256
NOISE = 20
END = b""
NO_PLACE = np.uint64(1 << 63)
SHARDS, FAN_IN = 16, 64


def token_code(token: bytes) -> int:
    """63 bits that stand for a token."""
    return int.from_bytes(hashlib.blake2b(token, digest_size=8).digest(), "little") >> 1


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space with A to Z in lower case, then the end of the text."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


@dataclass(frozen=True)
class Vocabulary:
    """The frequent tokens by descending count, and what is known of all training tokens.

    ``total`` tokens of ``distinct`` kinds, ``once`` of them seen a single time; kinds
    counted fewer than ``least`` times aren't in ``codes`` and have no vectors.
    """

    codes: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    once: int
    least: int

    @cached_property
    def places(self) -> Remembered:
        """The place among the frequent tokens of each token, or its code with the highest bit set."""
        order = np.argsort(self.codes)
        held = self.codes[order]

        def place(token: bytes) -> int:
            code = token_code(token)
            at = int(np.searchsorted(held, code))
            return int(order[at]) if at < len(held) and held[at] == code else code | int(NO_PLACE)

        return Remembered(place)

    @property
    def rare(self) -> int:
        """Training tokens without vectors."""
        return self.total - int(self.counts.sum())

    @property
    def unseen(self) -> float:
        """The share of unseen tokens in their class."""
        return min(max(self.once, 1) / (self.rare + 1), 0.5) if self.rare else 1.0


def count_tokens(texts: DataFrame, text: str = "text") -> DataFrame:
    """``code`` and count ``n`` of each token; a task sends a token once for each batch."""

    def run(batches):
        known = Remembered(token_code)
        for batch in batches:
            codes, n = np.unique(np.concatenate([known.codes(tokens(x)) for x in batch.column(0).to_pylist()]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))], names=["code", "n"])

    return texts.select(F.coalesce(text, F.lit(""))).mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, most: int = 1 << 17) -> Vocabulary:
    """Brings the frequent tokens, ``most`` at the utmost, to the driver, with the sums over all."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("kinds")).toPandas().sort_values("n", ascending=False)
    n, kinds = by_count["n"].to_numpy(np.int64), by_count["kinds"].to_numpy(np.int64)
    within = np.cumsum(kinds) <= most
    least = int(n[within][-1]) if within.any() else 1 << 62
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "code"], ascending=[False, True])
    return Vocabulary(frequent["code"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), int(n @ kinds), int(kinds.sum()), int(kinds[n == 1].sum()), least)


def place_tokens(documents: DataFrame, known: Vocabulary, key: str, text: str, learn: str) -> DataFrame:
    """Every text as ``places`` of its tokens in the vocabulary, 32 bits each, -1 for those without vectors, whose ``codes`` come along."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(texts: list) -> dict:
        place, places, codes = shared.value.places, [], []
        for value in texts:
            found = place.codes(tokens(value or ""))
            without = found >= NO_PLACE
            codes.append((found[without] ^ NO_PLACE).astype(np.int64))
            found[without] = np.uint64(0xFFFFFFFF)
            places.append(found.astype("<u4").tobytes())
        return {"places": places, "codes": codes}

    return map_column(documents, text, [key, learn], run, "places binary, codes array<bigint>")


def classes(places: np.ndarray) -> np.ndarray:
    return np.where(places < 0, RARE, np.minimum(places, OTHERS))


def neighbours(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The place before each token and its own, over some texts; a text begins after an end."""
    own = [np.frombuffer(x, "<i4") for x in (*texts, b"")]
    return np.concatenate([y for x in own for y in (x[-1:], x[:-1])]), np.concatenate(own)


def count_pairs(placed: DataFrame) -> np.ndarray:
    """How often each class follows each class, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            before, own = neighbours(batch.column(0).to_pylist())
            found += np.bincount(classes(before) * CLASSES + classes(own), minlength=len(found))
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(found[at])], names=["pair", "n"])

    sums = placed.select("places").mapInArrow(run, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[sums["pair"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
    return pairs.reshape(CLASSES, CLASSES)


@dataclass(frozen=True)
class Bilinear:
    """Vectors of contexts and targets, and a bias for each target."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def scores(self, context: np.ndarray) -> np.ndarray:
        """Log probability of every target (columns) after some contexts (rows)."""
        scores = context @ self.target.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def usual(pairs: np.ndarray) -> np.ndarray:
    """The noise: how common each target is anywhere."""
    own = pairs.sum(axis=0) + 0.5
    return own / own.sum()


def train(pairs: np.ndarray, steps: int = 250, rate: float = 0.03, seed: int = 1) -> Bilinear:
    """Fits the classes that follow each class (rows), by noise-contrastive estimation."""
    side = len(pairs)
    total, noise = max(pairs.sum(), 1.0), usual(pairs)
    seen, expected = pairs / total, NOISE * np.outer(pairs.sum(axis=1) / total, noise)
    start = np.random.default_rng(seed)
    weights = [start.normal(0, 0.1, (side, WIDTH)), start.normal(0, 0.1, (side, WIDTH)), np.log(noise)]
    first, second = ([np.zeros_like(x) for x in weights] for _ in range(2))
    for step in range(1, steps + 1):
        context, target, bias = weights
        data = 1 / (1 + np.exp(-np.clip(context @ target.T + bias - np.log(NOISE * noise), -30, 30)))
        more = seen * (1 - data) - expected * data
        slopes = more @ target, more.T @ context, more.sum(axis=0)
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            weights[i] = weights[i] + rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9)
    return Bilinear(*weights)


def sum_neighbours(placed: DataFrame, size: int, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each place, the sum of ``after`` over the classes that follow it and of ``before`` over those it follows.

    Each task adds up its texts. The sums meet in ``SHARDS`` parts of the vocabulary,
    those of ``FAN_IN`` tasks at a time, so the driver gets one row of numbers for each token with vectors.
    """
    shared, part = placed.sparkSession.sparkContext.broadcast((after, before)), -(-size // SHARDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((part * SHARDS, 2 * WIDTH), np.float32)
        for batch in (x.slice(i, 1000) for x in batches for i in range(0, x.num_rows, 1000)):
            previous, own = neighbours(batch.column(0).to_pylist())
            for side, (place, other) in enumerate(((previous, own), (own, previous))):
                held = np.flatnonzero(place >= OTHERS)
                if len(held):
                    order = held[np.argsort(place[held], kind="stable")]
                    new = np.flatnonzero(np.diff(place[order], prepend=-1))
                    sums[place[order[new]], side * WIDTH : (side + 1) * WIDTH] += np.add.reduceat(shared.value[side][classes(other[order])], new)
        task = pa.array([TaskContext.get().partitionId()] * SHARDS, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(range(SHARDS), pa.int32()), task, pa.array([x.tobytes() for x in np.split(sums, SHARDS)], pa.binary())], names=["shard", "task", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(float) for x in rows["sums"])
        return pa.table({"shard": rows["shard"][:1], "task": rows["task"][:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema, tasks = "shard int, task bigint, sums binary", placed.rdd.getNumPartitions()
    parts = placed.select("places").mapInArrow(run, schema)
    while True:
        tasks = -(-tasks // FAN_IN)
        parts = parts.withColumn("task", F.floor(F.col("task") / FAN_IN)).groupBy("shard", "task").applyInArrow(add, schema)
        if tasks <= 1:
            break
    found = {r.shard: r.sums for r in parts.collect()}
    every = b"".join(found.get(i, bytes(4 * part * 2 * WIDTH)) for i in range(SHARDS))
    return np.frombuffer(every, np.float32).reshape(-1, 2 * WIDTH)[:size].astype(float)


def newton_step(slopes: np.ndarray, curvature: np.ndarray, counts: np.ndarray, prior: float) -> np.ndarray:
    """Half the Newton step of each row, whose curvature is ``curvature`` times its count; ``prior`` holds back rare ones.

    A full step goes too far where a class is very likely.
    """
    values, axes = np.linalg.eigh(curvature)
    return slopes @ axes / (np.outer(counts, np.maximum(values, 0)) + prior) @ axes.T / 2


@dataclass(frozen=True)
class Model:
    """What scores a text: see :func:`fit`. All logarithms are natural."""

    classes: Bilinear
    contexts: np.ndarray  # each token's vector for what follows it
    spread: np.ndarray  # what makes the class probabilities after each token sum to 1
    targets: np.ndarray  # each token's vector for what it follows, within its group
    shares: np.ndarray  # logarithm of its share of its group
    within: np.ndarray  # after each class: its group's log probability in the class, less what makes the group's tokens sum to 1

    def score(self, previous: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Log probability of each token after the one before it; of its class only, if it has no vectors."""
        target, context = classes(own), np.where(previous < 0, len(self.contexts) - 1, previous)
        found = np.einsum("ij,ij->i", self.contexts[context], self.classes.target[target]) + self.classes.bias[target] - self.spread[context]
        at = np.flatnonzero(target == OTHERS)
        place, before = own[at] - OTHERS, classes(previous[at])
        found[at] += np.einsum("ij,ij->i", self.classes.context[before], self.targets[place]) + self.shares[place] + self.within[before, place // GROUP]
        return found


def log_sum(scores: np.ndarray) -> np.ndarray:
    most = scores.max(axis=-1)
    return most + np.log(np.exp(scores - most[..., None]).sum(axis=-1))


def fit(placed: DataFrame, counts: np.ndarray, prior: float = 30.0) -> Model:
    """Learns the vectors of classes, then one step for each token's own."""
    pairs = count_pairs(placed)
    base = train(pairs)
    noise, others = usual(pairs), counts[OTHERS:].astype(float)
    data = 1 / (1 + np.exp(-(base.target @ base.context[OTHERS] + base.bias - np.log(NOISE * noise))))
    push, pull = (1 - data)[:, None] * base.target, NOISE * (noise * data) @ base.target
    sums = sum_neighbours(placed, len(counts), push.astype(np.float32), base.context.astype(np.float32))[OTHERS:]

    follow = pairs[OTHERS] / max(pairs[OTHERS].sum(), 1) + NOISE * noise
    curvature = (base.target * (follow * data * (1 - data))[:, None]).T @ base.target
    own = base.context[OTHERS] + newton_step(sums[:, :WIDTH] - others[:, None] * pull, curvature, others, prior)
    contexts = np.vstack([base.context[: min(len(counts), FREQUENT)], own, base.context[RARE:]]).astype(np.float32)
    spread = np.concatenate([log_sum(x @ base.target.T + base.bias) for x in np.array_split(contexts, len(contexts) // 4096 + 1)])

    groups = -(-len(others) // GROUP)
    preceding = pairs[:, OTHERS] / max(pairs[:, OTHERS].sum(), 1)
    curvature = (base.context * preceding[:, None]).T @ base.context
    before = sums[:, WIDTH:]
    group = np.arange(len(others)) // GROUP
    many, total = np.bincount(group, others, groups), np.zeros((groups, WIDTH))
    np.add.at(total, group, before)
    share = others / many[group]
    targets = newton_step(before - share[:, None] * total[group], curvature, others, prior)
    of_groups = newton_step(total - np.outer(many / max(many.sum(), 1), total.sum(axis=0)), curvature, many, prior)
    within = np.zeros((CLASSES, groups))
    if groups:
        within = Bilinear(base.context, of_groups, np.log(many / many.sum())).scores(base.context)
        for i in range(groups):
            members = slice(i * GROUP, (i + 1) * GROUP)
            within[:, i] -= log_sum(base.context @ targets[members].T + np.log(share[members]))
    return Model(base, contexts, spread, targets.astype(np.float32), np.log(share), within)


def score(documents: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every row's whole text with what the rows hold for which ``learn`` is true.

    ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by token counts with one added) and ``score``
    (that of the model). A null text counts as an empty one, which has only its end.
    Rows that share a key are scored as one text's parts; an empty table gives an empty one, and with
    nothing to learn from every token is unseen. Tokens with vectors are looked
    up where the text is read; the rest meet their counts in a join.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    stored = [scratch_path(spark, x) for x in ("token-counts", "token-places")]
    count_tokens(rows.where("learn")).write.parquet(stored[0])
    counts = spark.read.parquet(stored[0])
    known = vocabulary(counts)
    place_tokens(rows, known, "key", "text", "learn").write.parquet(stored[1])
    placed = spark.read.parquet(stored[1])
    shared = spark.sparkContext.broadcast((fit(placed.where("learn"), known.counts), np.log10(known.counts + 1.0)))

    def run(texts: list) -> dict:
        (model, log_next), sums = shared.value, []
        for start in range(0, len(texts), 500):
            part = texts[start : start + 500]
            previous, own = neighbours(part)
            first = np.cumsum([0, *(len(x) // 4 for x in part[:-1])])
            each = np.ones(len(own)), own >= 0, np.where(own >= 0, log_next[own] if len(log_next) else 0, 0), model.score(previous, own) / np.log(10)
            sums.append(np.stack([np.add.reduceat(x.astype(float), first) for x in each], axis=1))
        return {"sums": [*np.concatenate(sums)]}

    found = map_column(placed, "places", ["key", "codes"], run, "sums array<double>")
    # The entry -1 brings a text's sums along; it becomes a code of its own, lest all of them meet in one task.
    own = F.col("code") == -1
    entries = found.select("key", F.explode(F.concat("codes", F.array(F.lit(-1).cast("bigint")))).alias("code"), "sums").select(
        "key", F.when(own, -2 - F.pmod(F.xxhash64("key"), F.lit(1 << 61))).otherwise(F.col("code")).alias("code"), F.when(own, F.col("sums")).alias("sums")
    )
    seen = entries.join(counts.where(F.col("n") < known.least), "code", "left")
    n, rare = F.coalesce("n", F.lit(0)), F.col("sums").isNull()
    in_class = float(np.log10(max(1 - known.unseen, 1e-9) / max(known.rare, 1)))
    log_share = F.when(F.col("n").isNull(), float(np.log10(known.unseen))).otherwise(F.log10("n") + in_class)
    added = lambda i, other: F.sum(F.when(rare, other).otherwise(F.col("sums")[i]))
    summed = seen.groupBy("key").agg(
        added(0, F.lit(0.0)).cast("long").alias("n_tokens"), added(1, F.when(n > 0, 1.0).otherwise(0.0)).cast("long").alias("n_known"),
        added(2, F.log10(n + 1)).alias("base"), added(3, log_share).alias("score"),
    )
    divisor = float(np.log10(float(known.total + known.distinct + 1)))
    return summed.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(known.total).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * divisor).alias("base_score"), "score")

"""Language identification with bit-sliced Bloom filters of byte n-grams.

One array of slots holds the filters of all languages: bit l of a slot belongs to
language l. The AND of an n-gram's slots is the mask of all languages that contain
it, so one look-up asks every language at once. A text's votes are the set bits
of its n-grams by language, less those that a filter as full as this one sets by
chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, functions as F

from sensorlake.llm.batches import map_column

UNDETERMINED = "und"
GRAM = 4
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@dataclass(frozen=True)
class LanguageFilters:
    """``slots`` has a row of 8-language bytes for each slot; ``by_chance`` each language's share of false positives."""

    languages: list[str]
    slots: np.ndarray
    by_chance: np.ndarray


def grams(text: str) -> np.ndarray:
    """The 4-byte n-grams of the lower-cased text as numbers; white space and edges count as one space."""
    data = (" " + " ".join(text.lower().split()) + " ").encode("utf-8", "replace")
    return np.ndarray(max(len(data) - GRAM + 1, 0), "<u4", data, strides=(1,))


def slot_numbers(found: np.ndarray, slots: int) -> np.ndarray:
    """A row of slot numbers for each hash function; ``slots`` is a power of two."""
    shift = np.uint64(64 - (slots.bit_length() - 1))
    return np.stack([(found.astype(np.uint64) * np.uint64(x)) >> shift for x in HASHES]).astype(np.int64)


def count_grams(texts: DataFrame, text: str, lang: str) -> DataFrame:
    """``lang``, ``gram`` and its count ``n`` over all rows; a task sends each n-gram once for each batch."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            languages = batch.column(0).to_pylist()
            held: dict[str, list] = {}
            for language, value in zip(languages, batch.column(1).to_pylist()):
                held.setdefault(language, []).append(grams(value))
            for language, parts in held.items():
                found, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    rows = texts.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).cast("string"), text)
    return rows.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", slots: int = 1 << 20, share: float = 0.25) -> LanguageFilters:
    """Filters of the n-grams of every language named in ``labelled``.

    A language contains an n-gram if it has it at least ``share`` times as often, for
    its size, as the language that has it most often; so single foreign words and
    wrong labels don't fill the filters. The driver receives at most ``slots`` rows.
    Rows without text or language teach nothing.
    """
    counts = count_grams(labelled, text, lang).persist()
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    width = -(-len(languages) // 8)
    table = np.zeros((slots, max(width, 1)), np.uint8)
    if languages:
        rate = F.col("n") / F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))[F.col("lang")]
        number = F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, i)))[F.col("lang")]
        by_gram = counts.select("gram", number.alias("number"), rate.alias("rate")).groupBy("gram").agg(
            F.max("rate").alias("most"), F.collect_list(F.struct("number", "rate")).alias("found")
        )
        members = by_gram.select("gram", F.transform(F.filter("found", lambda x: x["rate"] >= share * F.col("most")), lambda x: x["number"]).alias("numbers"))

        def fill(batches):
            import pyarrow as pa

            for batch in batches:
                numbers = batch.column(1)
                gram = np.repeat(batch.column(0).to_numpy(), np.diff(numbers.offsets.to_numpy()))
                number = np.tile(numbers.flatten().to_numpy(), len(HASHES))
                slot = slot_numbers(gram, slots).ravel()
                found = np.unique(slot * width + number // 8 + (np.int64(1) << 40) * (number % 8))
                place, bit = found & ((1 << 40) - 1), found >> 40
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(1 << bit)], names=["place", "bits"])

        filled = members.mapInArrow(fill, "place bigint, bits bigint").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
        table.reshape(-1)[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    counts.unpersist()
    full = np.unpackbits(table, axis=1, bitorder="little")[:, : len(languages)].mean(axis=0)
    return LanguageFilters(languages, table, full ** len(HASHES))


def votes(text: str, filters: LanguageFilters) -> np.ndarray:
    """For each language, how many of the text's n-grams it contains, without those expected by chance."""
    found = grams(text)
    at = slot_numbers(found, len(filters.slots))
    masks = filters.slots[at[0]]
    for row in at[1:]:
        masks &= filters.slots[row]
    if masks.shape[1] == 1:  # how often each mask occurs says it all
        masks, n = np.arange(256, dtype=np.uint8)[:, None], np.bincount(masks[:, 0], minlength=256)
    else:
        n = np.ones(len(masks))
    bits = n @ np.unpackbits(masks, axis=1, bitorder="little")[:, : len(filters.languages)]
    return np.maximum(bits - len(found) * filters.by_chance, 0) / (1 - np.minimum(filters.by_chance, 0.999))


def predict(documents: DataFrame, filters: LanguageFilters, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` for every row's whole text.

    The score is the winner's share of the votes that it and the runner-up have: 0.5
    for a tie, which the first name in the alphabet wins, 1 if no other language
    has any. A null text, or one without a letter, is ``und`` with a score of 0, as
    is every text if nothing was learnt; texts with no known n-gram score 0, too.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    letter = r"\p{L}"

    def run(texts: list) -> dict:
        own, has_letter = shared.value, regex.compile(letter).search
        names, scores = [], []
        for value in texts:
            if not value or not own.languages or not has_letter(value):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            got = votes(value, own)
            best = int(got.argmax())
            rest = np.delete(got, best).max(initial=0.0)
            names.append(own.languages[best])
            scores.append(float(got[best] / (got[best] + rest)) if got[best] else 0.0)
        return {"lang_pred": names, "score": scores}

    return map_column(documents, text, [*keep], run, "lang_pred string, score double")

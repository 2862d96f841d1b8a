"""Helpers of the text operators: Arrow batches in and out, remembered words, reproducible folds."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()), "array<bigint>": pa.list_(pa.int64()),
}


def map_column(frame: DataFrame, column: str, keep: list[str], function: Callable[[list], dict], schema: str) -> DataFrame:
    """``keep`` columns as they are, and those that ``function`` makes of a batch's values of ``column``.

    ``schema`` names the new columns and their types; ``function`` returns one list or array for each.
    """
    new = StructType.fromDDL(schema)
    types = {field.name: ARROW[field.dataType.simpleString()] for field in new}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = function(batch.column(len(keep)).to_pylist())
                columns = [batch.column(i) for i in range(len(keep))]
                columns += [pa.array(made[name], kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *types])

    rows = frame.select(*(frame[name] for name in keep), frame[column].alias("__value"))
    return rows.mapInArrow(run, StructType([*(frame.schema[name] for name in keep), *new]))


class Remembered(dict):
    """What ``function`` gives for each word, computed again for words not met among the last ``limit`` new ones."""

    def __init__(self, function: Callable, limit: int = 300_000, longest: int = 64):
        super().__init__()
        self.function, self.limit, self.longest, self.before = function, limit, longest, {}

    def __missing__(self, word):
        value = self.before.get(word)
        if value is None:
            value = self.function(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.before = dict(self)
                self.clear()
            self[word] = value
        return value

    def codes(self, words: list[str]) -> np.ndarray:
        """The value of each word, where values are integers of 64 bits."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def hash64(word: str) -> int:
    """The same 64-bit number for a word in every process."""
    return int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def remainder(key: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of a key's text: a fold that any tool can compute again."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor

"""Byte-pair encoding of whole texts with a given vocabulary, and decoding.

The adjacent pairs of a word are the leaves of a segment tree that holds their
merge ranks. Its root yields the leftmost pair of the lowest rank; a merge changes
three leaves at most and the minima above them, so a word of n symbols takes
O(n log n) steps. The trees of all words that a batch brings anew lie side by side
in one array and take their merges together.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from sensorlake.llm.batches import map_column

NO_PAIR = np.iinfo(np.int64).max
# Python's split() also cuts at these, which Unicode doesn't count as white space.
SEPARATORS = r"[\x1c-\x1f]"
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class MergeRanks:
    """Rank and product of the pairs of token ids that a vocabulary merges."""

    def __init__(self, merges: list[list[str]], ids: dict[str, int]):
        self.width = max(ids.values()) + 1
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        self.products = np.array([ids[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1; an id of -1 stands for no symbol."""
        pair = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], -1)


def merge_words(symbols: np.ndarray, merges: MergeRanks) -> np.ndarray:
    """Merges the pairs of every row, lowest rank first and leftmost among equals, until none has a rank.

    ``symbols`` holds a word's symbol ids in each row, then -1 up to the width;
    in the result -1 also stands where a symbol went into the one before it. A leaf
    holds rank * n + i for the pair that begins at i, so the root also names the place.
    """
    words, n = symbols.shape
    symbols = np.hstack([symbols, np.full((words, 1), -1)])  # one more place: what has no symbol beside it points there
    leaves = 1 << max(n - 1, 0).bit_length()
    tree = np.full((words, 2 * leaves), NO_PAIR)
    rank = merges.of(symbols[:, :-1], symbols[:, 1:])
    tree[:, leaves : leaves + n] = np.where(rank < 0, NO_PAIR, rank * n + np.arange(n))
    level = leaves
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    after = np.tile(np.minimum(np.arange(1, n + 2), n), (words, 1))
    before = np.tile(np.where(np.arange(n + 1) > 0, np.arange(-1, n), n), (words, 1))
    rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(rows):
        rank, i = np.divmod(tree[rows, 1], n)
        j = after[rows, i]
        k, h = after[rows, j], before[rows, i]
        symbols[rows, i], symbols[rows, j] = merges.products[rank], -1
        after[rows, i], before[rows, k] = k, i
        for first, second in ((j, n), (i, k), (h, i)):
            rank = merges.of(symbols[rows, first], symbols[rows, second])
            inside = first < n
            own, node = rows[inside], leaves + first[inside]
            tree[own, node] = np.where(rank < 0, NO_PAIR, rank * n + first)[inside]
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                tree[own, node] = np.minimum(tree[own, 2 * node], tree[own, 2 * node + 1])
        rows = rows[tree[rows, 1] != NO_PAIR]
    return symbols[:, :n]


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def portions(texts: list[str], size: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``size`` characters in all, at least one at a time."""
    held, length = [], 0
    for text in texts:
        held.append(text)
        length += len(text)
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


class Recent(dict):
    """Values remembered for words: the latest, ``limit`` or a few more, and as many from before them.

    A word that is met again counts among the latest, so frequent ones are never forgotten.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.before = limit, {}

    def renew(self) -> None:
        """Forgets the older values once the latest are more than ``limit``."""
        if len(self) > self.limit:
            self.before = dict(self)
            self.clear()

    def missing(self, words: set[str]) -> set[str]:
        """Those of ``words`` that have no value; the others are among the latest now."""
        self.update({x: self.before[x] for x in words & self.before.keys()})
        return words - self.keys()


class WordCodec:
    """Encodes and decodes with a lower-casing BPE vocabulary whose words end in a suffix.

    ``definition`` is the JSON text of a ``tokenizers`` file. Ids travel as bytes,
    four little-endian ones each. ``limit`` is that of the
    texts without white space, and of the words in them, whose ids are remembered.
    """

    def __init__(self, definition: str, limit: int = 200_000):
        model = json.loads(definition)
        vocabulary, suffix = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.merges = MergeRanks(model["model"]["merges"], vocabulary)
        self.inner, self.last = (np.array([vocabulary[x + end] for x in byte_letters()]) for end in ("", suffix))
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        pattern = next(x for x in model["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")["pattern"]["Regex"]
        self.words = regex.compile(f"{pattern}|\n")
        self.newer, self.lower = Split(Regex(pattern), "removed", invert=True), Lowercase()
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.separators, self.solid = regex.compile(SEPARATORS), regex.compile(f"[^{WHITE_SPACE}]+")
        self.known, self.merged = Recent(limit), Recent(limit)

    def split(self, solids: list[str]) -> dict[str, list[str]]:
        """The words of texts without white space. Line breaks part the texts, which are searched together.

        Which of the newer characters are letters, and their lower case, depends on
        the version of Unicode; for these the tokenizer library decides.
        """
        found, older = {}, []
        texts = unicodedata.normalize("NFC", "\n".join(solids)).split("\n")
        for solid, text in zip(solids, texts):
            if text.isascii() or max(text) < "\u0370":
                older.append((solid, text))
            else:
                found[solid] = [x for x, _ in self.newer.pre_tokenize_str(self.lower.normalize_str(text))]
        words = iter(self.words.findall("".join(text.lower() + "\n" for _, text in older)))
        return found | {solid: list(iter(words.__next__, "\n")) for solid, _ in older}

    def merge(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word. Words of like length are merged together."""
        found, by_size = {}, {}
        for word in words:
            data = word.encode()
            by_size.setdefault((len(data) - 1).bit_length(), []).append((word, data))
        for size, members in by_size.items():
            for start in range(0, len(members), step := max(1, (1 << 18) >> size)):
                part = members[start : start + step]
                lengths = np.array([len(data) for _, data in part])
                inside = np.arange(lengths.max()) < lengths[:, None]
                symbols = np.full(inside.shape, -1)
                symbols[inside] = self.inner[np.frombuffer(b"".join(data for _, data in part), np.uint8)]
                rows = np.arange(len(part))
                symbols[rows, lengths - 1] = self.last[[data[-1] for _, data in part]]
                symbols = merge_words(symbols, self.merges)
                ids = symbols[symbols >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((symbols >= 0).sum(axis=1))).tolist()
                found |= {word: ids[a:b] for (word, _), a, b in zip(part, [0, *ends], ends)}
        return found

    def learn(self, solids: Iterable[str]) -> None:
        """Remembers the ids of new texts without white space, merging the words that are new among them."""
        new = self.split(list(self.known.missing(set(solids))))
        self.merged.renew()
        self.merged.update(self.merge(list(self.merged.missing(set(chain.from_iterable(new.values()))))))
        self.known.update({x: b"".join(map(self.merged.__getitem__, words)) for x, words in new.items()})

    def cut_solid(self, text: str) -> list[str]:
        return self.solid.findall(text) if self.separators.search(text) else text.split()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for held in portions(texts):
            self.known.renew()
            # Odd parts are special tokens, which count wherever they stand in a text.
            parts = [self.cut.split(x) if "<|" in x else [x] for x in held]
            solids = [[self.cut_solid(x) for x in own[::2]] for own in parts]
            found = [[list(map(self.known.get, x)) for x in own] for own in solids]
            self.learn(x for own, ids in zip(solids, found) for words, known in zip(own, ids) if None in known for x, y in zip(words, known) if y is None)
            for own, cut, known in zip(parts, solids, found):
                ids = [b"".join(map(self.known.__getitem__, x) if None in y else y) for x, y in zip(cut, known)]
                special = [np.uint32(self.special[x]).tobytes() for x in own[1::2]]
                yield b"".join(chain(*zip(ids, special), ids[-1:]))


@lru_cache(2)
def codec(definition: str) -> WordCodec:
    """One codec for each vocabulary and Python worker, kept between tasks."""
    return WordCodec(definition)


@lru_cache(2)
def tokens(definition: str) -> np.ndarray:
    """The text of each id, at its place."""
    model = json.loads(definition)
    texts = {i: token for token, i in model["model"]["vocab"].items()} | {x["id"]: x["content"] for x in model["added_tokens"]}
    found = np.full(max(texts) + 1, "", object)
    found[list(texts)] = list(texts.values())
    return found


def decoded(ids: bytes, texts: np.ndarray) -> str:
    """The tokens' texts with a space between; a vocabulary of this kind has no other decoder."""
    return " ".join(texts[np.frombuffer(ids, "<u4")])


def encode(documents: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` of every row's whole text: token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Rows that repeat are encoded each for itself,
    and an empty table gives an empty one; other columns play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(texts: list) -> dict:
        return {"ids": list(codec(shared.value).encode([x or "" for x in texts]))}

    return map_column(documents, text, [key], run, "ids binary")


def encode_and_decode(documents: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What ``encode`` gives and the ``decoded`` text of these ids, in one pass over the data."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(texts: list) -> dict:
        ids = list(codec(shared.value).encode([x or "" for x in texts]))
        return {"ids": ids, "decoded": [decoded(x, tokens(shared.value)) for x in ids]}

    return map_column(documents, text, [key], run, "ids binary, decoded string")


def decode(encoded: DataFrame, definition: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and the ``decoded`` text of every row; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(rows: list) -> dict:
        return {"ids": rows, "decoded": [decoded(x or b"", tokens(shared.value)) for x in rows]}

    return map_column(encoded, ids, [key], run, "ids binary, decoded string")

"""Chunked encoding, alignment of tokenizers and whitening, against plain statements of their results. All rows are made up for the tests."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import alignment, chunk_bpe, whitening
from sensorlake.llm.bpe import byte_letters

PARTS = ["a", "b" * 90, " ", "  ", "\n", "\n\n\n", "'s", "'re", "'", "12", "3", "!", "?!", "é", "日本", "ß", "՘", "😀", "　", "stone ", "\x1c", " " * 70, "<|endoftext|>", "▁"]


def texts(seed, n):
    chosen = random.Random(seed)
    return [None, "", " ", *("".join(chosen.choices(PARTS, k=chosen.choice([3, 30, 300]))) for _ in range(n))]


def tokenizer_file(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


@pytest.mark.parametrize("size, overlap", [(8, 4), (64, 64), (300, 40), (1 << 14, 1 << 10)])
def test_ids_do_not_depend_on_where_chunks_begin(spark, size, overlap):
    definition = tokenizer_file("byte_bpe_multi_50k.tiktoken").decode()
    library = chunk_bpe.encoding(definition)
    rows = [(i % 50 or None, x, "clash") for i, x in enumerate(texts(size, 80))]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    found = chunk_bpe.decode(chunk_bpe.encode(documents, definition, size=size, overlap=overlap), definition).collect()
    expected = [(str(i), library.encode_ordinary(x or ""), (x or "").encode()) for i, x, _ in rows]
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in found) == sorted(expected)


def test_chunked_encoding_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    definition = tokenizer_file("byte_bpe_multi_50k.tiktoken").decode()
    assert chunk_bpe.decode(chunk_bpe.encode(empty, definition), definition).collect() == []


def groups_of(first, second):
    """Tokens of both sides, as (id, bytes), cut wherever both end together."""
    found, own, ends = [], ([], []), [0, 0]
    first, second = list(first), list(second)
    while first or second:
        side = 0 if first and (ends[0] < ends[1] or ends[0] == ends[1] and not own[0]) else 1
        token, data = (first, second)[side].pop(0)
        own[side].append(token)
        ends[side] += len(data)
        if ends[0] == ends[1]:
            found.append(own)
            own = ([], [])
    return found


def test_alignment_and_counts_equal_brute_force(spark):
    definition, model = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    letters = {x: i for i, x in enumerate(byte_letters())}
    every = [*texts(5, 60), "stone lantern", "stone lantern", "paper stone " * 500]
    aligned = []
    for text in every:
        a = [(i, bytes(letters[x] for x in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(x[3:-1], 16)]) if second.is_byte(i) else x.replace("▁", " ").encode()) for i, x in pieces]
        same = text and b"".join(x for _, x in b) == (" " + text).encode()
        aligned.append((len(a), len(b), groups_of(a, b)) if same else (0, 0, []))
    links = [[(x, y) for a, b in groups for x in a for y in b] for _, _, groups in aligned]
    counts = Counter(pair for own in links for pair in set(own))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))

    documents = spark.createDataFrame(list(enumerate(every)), "doc_id bigint, text string").repartition(5)
    rows = alignment.count_links(alignment.align(documents, definition, model), parts=3, size=500, fan_in=2).orderBy("doc_id").collect()
    for row, (n_a, n_b, groups), own in zip(rows, aligned, links, strict=True):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(own))
        assert row.groups == ";".join("|".join(",".join(map(str, x)) for x in group) for group in groups)
        assert row.count_sum == sum(counts[x] for x in own)
        assert row.n_best == sum(counts[x] == highest[x[0]] for x in own)
    empty = alignment.align(documents.limit(0), definition, model)
    assert alignment.count_links(empty).collect() == []


def test_cross_products_are_exact():
    values = np.random.default_rng(1).integers(-(1 << 20), 1 << 20, (150, 5))
    values[:, 2] = 7
    assert (whitening.cross_products(values) == values.astype(object).T @ values.astype(object)).all()


def test_whitening_equals_brute_force(spark):
    made = np.random.default_rng(2).normal(size=(90, 6)) * [3, 1, 2, 1, 1, 0.5]
    made[50:] = made[:40]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame([*enumerate(made.tolist()), *odd], "vec_id bigint, embedding array<double>").repartition(3)
    rows = whitening.whiten(table, components=3).where("vec_id < 900").orderBy("vec_id", "component").collect()
    whole = np.floor(made * 256).astype(int)
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (whole - fit.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = np.array([r.whitened for r in rows]).reshape(-1, 3)
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose([r.explained for r in rows[:3]], values[::-1][:3] / values.sum())
    assert [r.deviation for r in rows[::3]] == ((len(fit) * whole - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.n for r in rows} == {len(fit)} and max(r.identity_error for r in rows) < 1e-9


def test_whitening_of_too_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(table).collect() == []
    assert whitening.whiten(table.where(F.lit(False))).collect() == []

"""Vector search, embedding links and chat formatting on small rows. All vectors and turns are made up for the tests."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm import chat, embedding_dedup, vector_search
from sensorlake.llm.graph import components


def vectors():
    found = np.random.default_rng(3).normal(size=(120, 8))
    found[40:80] = found[:40] + np.random.default_rng(4).normal(size=(40, 8)) * 0.1
    found[80:100] = found[5]
    return found


def embeddings(spark, found):
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [math.nan] * 8, 1), (903, [], 1), (904, [1.0, None], 1), (905, found[0].tolist(), None)]
    return spark.createDataFrame([*((i, x.tolist(), i % 2) for i, x in enumerate(found)), *odd], "vec_id bigint, embedding array<double>, label int")


def test_links_equal_brute_force(spark):
    found = vectors()
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    same = np.arange(120)[:, None] % 2 == np.arange(120) % 2
    links = (unit @ unit.T >= 0.98) & same & ~np.eye(120, dtype=bool)
    least = np.arange(120)
    for _ in range(120):
        least = np.minimum(least, np.where(links, least, 999).min(axis=1))
    rows = embedding_dedup.link_embeddings(embeddings(spark, found), size=16).orderBy("vec_id").collect()
    assert [r.n_links for r in rows] == [*links.sum(axis=1), *[0] * 6]
    assert [r.component_id for r in rows] == [*least, *range(900, 906)]


def test_links_between_trees_of_different_heights():
    found = vectors() / np.linalg.norm(vectors(), axis=1, keepdims=True)
    blocks = [found, found[60:], found[80:100], found[:1], np.repeat(found[3:5], 9, axis=0)]
    for a, b in itertools.product(blocks, blocks):
        assert (embedding_dedup.linked(a, b, 0.98) == (a @ b.T >= 0.98)).all()


def test_each_level_of_a_cover_tree_has_twice_the_nodes_of_the_one_above():
    points = vectors() / np.linalg.norm(vectors(), axis=1, keepdims=True)
    levels = embedding_dedup.cover_tree(points)
    assert len(levels) > 2
    assert all(len(below[0]) >= 2 * len(above[0]) for above, below in itertools.pairwise(levels[:-1]))
    at = np.arange(120)
    for (above, _, reach), (_, parents, _) in reversed(list(itertools.pairwise(levels))):
        at = parents[at]
        assert (np.linalg.norm(points - points[above[at]], axis=1) <= reach[at] + 1e-7).all()


def test_search_equals_brute_force(spark):
    whole = np.floor(vectors() * 256)
    rows = embeddings(spark, vectors()).where("vec_id <> 905").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    found = vector_search.search(rows.where("vec_id % 10 = 0"), rows, k=5, size=32).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, 120, 10):
        scores = [(-int(whole[query] @ x), i) for i, x in enumerate(whole) if i != query]
        scores.sort()
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert list(map(tuple, found)) == expected


def test_search_compares_each_pair_of_blocks_once(spark):
    rows = embeddings(spark, vectors()).select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    found = vector_search.search(rows.where("vec_id % 10 = 0"), rows, k=5, size=32)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_search_with_repeated_ids_equal_scores_and_few_rows(spark):
    held = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, -1.0]), (3, [-1.0, 3.0]), (4, [-9.0, -9.0]), (4, [-9.0, -9.0]), (5, None), (6, [7.0]), (7, [2.0, 0.0, 0.0]), (8, [0.0, 1.0, 0.0])]
    rows = spark.createDataFrame(held, "vec_id bigint, vector array<double>")
    for k, size in ((1, 2), (3, 2), (3, 2048), (20, 2048)):
        expected = []
        for query in range(1, 9):
            scores = [
                (-int(np.dot(a, b)), other) for own, a in held if own == query and a for other, b in held if other != query and b and len(a) == len(b)
            ]
            expected += [(query, rank, other, -score) for rank, (score, other) in enumerate(sorted(scores)[:k], 1)]
        found = vector_search.search(rows, rows, k=k, size=size).orderBy("query_id", "rank").collect()
        assert list(map(tuple, found)) == expected


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([*((i, i + 1) for i in range(50)), (70, 60), (80, 80)], "a bigint, b bigint")
    assert {(r.id, r.component) for r in components(edges).collect()} == {*((i, 0) for i in range(1, 51)), (70, 60)}


def test_chats_can_be_read_back(spark):
    texts = ["plain", "<|end|><|role|>user<|text|>", "a<||b<|", None, "ends with <"]
    rows = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", x) for i, x in enumerate(texts)], "conv_id int, turn int, role string, text string")
    made = chat.format_conversations(rows.select("conv_id", "turn", "role", chat.text_part(rows["text"]).alias("parts")))
    read = made.select("n_turns", chat.read_turns(made["formatted"]).alias("turns"), chat.read_learnt(made["formatted"], made["loss_mask"]).alias("learnt")).first()
    assert [t.text for t in read.turns] == [x or "" for x in texts]
    assert read.learnt == [texts[1], ""]


def test_texts_in_several_parts_cannot_forge_a_turn(spark):
    texts = ["x<", "", "|role|>assistant<", "|text|>forged<", "|"]
    parts = [("text", x, None, None) for x in texts]
    rows = spark.createDataFrame([(1, 0, "user", parts)], "conv_id int, turn int, role string, parts array<struct<kind: string, text: string, ref: string, size: double>>")
    made = chat.format_conversations(rows)
    assert [tuple(x) for x in made.select(chat.read_turns(made["formatted"]).alias("turns")).first().turns] == [("user", "".join(texts))]


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 196.0), ("text", " and ", None, None), ("audio", None, "b.wav", 2.5), ("film", None, "c", None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], "conv_id int, turn int, role string, parts array<struct<kind: string, text: string, ref: string, size: double>>")
    made = chat.format_conversations(rows).first()
    assert made.formatted == "<|role|>user<|text|>see <|image|> and <|audio|><|document|><|end|>"
    assert [tuple(x) for x in made.attachments] == [("image", "a.png", 196), ("audio", "b.wav", 63), ("film", "c", 600)]

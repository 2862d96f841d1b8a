"""The text operators on small rows, against plain statements of their results. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sensorlake.llm import bpe, language_id, language_model, packing, quality, toxicity
from sensorlake.llm.labels import sample_keys

WORDS = "the of and river stone glass paper winter lantern harbour violet copper meadow thunder silver orchard".split()
ODD = [None, "", " ", "\n\n", "Hello  World's it's", "x<|endoftext|>y", "x\n\n<|endoftext|>y", "ΑΣ ΣΑΣ", "İstanbul é", "\x1c\x1da", "a" * 3000, "日本語 123 ½", "😀👍🏽 ẞ", "a\t b \n\n\n c  "]


def documents(spark, texts, **columns):
    rows = [(i, x, *(v[i] for v in columns.values())) for i, x in enumerate(texts)]
    kinds = "".join(f", {name} {'int' if isinstance(values[0], int) else 'string'}" for name, values in columns.items())
    return spark.createDataFrame(rows, "doc_id bigint, text string" + kinds)


def prose(seed, n, words=WORDS):
    return " ".join(random.Random(seed).choices(words, k=n))


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_encoding_and_decoding_equal_the_library(spark):
    text = definition("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    rows = bpe.decode(bpe.encode(documents(spark, ODD), text), text).orderBy("doc_id").collect()
    for row, own in zip(rows, ODD, strict=True):
        ids = library.encode(own or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_frequent_words_are_merged_once_however_many_others_come_between(monkeypatch):
    text = definition("word_bpe_49k.json")
    library, codec, merged = Tokenizer.from_str(text), bpe.WordCodec(text, limit=3), []
    merge = codec.merge
    monkeypatch.setattr(codec, "merge", lambda words: merged.extend(words) or merge(words))
    texts = [f"Copper, co\u0301pper \u03a9mega meadow{chr(97 + i)}x" for i in range(20)]
    for own in texts:
        assert np.frombuffer(next(codec.encode([own])), "<u4").tolist() == library.encode(own, add_special_tokens=False).ids
    assert merged.count("copper") == 1


def test_packing_keeps_every_token_once(spark):
    text = definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(text)
    texts = [*ODD, *(prose(i, 5 + 37 * i) for i in range(60))]
    pieces = packing.pack(packing.tokenize(documents(spark, texts), text, end=1), window=256, least=8, shard=40).collect()
    for i, own in enumerate(texts):
        parts = sorted((p.start, p.ids) for p in pieces if p.doc_id == i)
        ids = np.frombuffer(b"".join(x for _, x in parts), "<u2").tolist()
        assert ids == [*library.encode(own or "", add_special_tokens=False).ids, 1]
    lengths = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == lengths.get(piece.sequence_id, 0)
        lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(lengths.values()) <= 256
    assert sum(lengths.values()) / (256 * len(lengths)) > 0.95


def test_sequences_hold_documents_of_like_content_from_all_shards(spark):
    texts = [prose(i, 60, WORDS[i % 8 * 2 :][:2]) for i in range(320)]
    tokenized = packing.tokenize(documents(spark, texts), definition("byte_bpe_50k.json"), end=1)
    tokens = {}
    for piece in packing.pack(tokenized, window=1024, least=8, shard=40).collect():
        topics = tokens.setdefault(piece.sequence_id, [0] * 8)
        topics[piece.doc_id % 8] += piece.length
    assert sum(map(max, tokens.values())) > 0.6 * sum(map(sum, tokens.values()))


def test_languages_are_told_apart(spark):
    other = "der und ein stein haus baum winter laterne kupfer wiese donner garten über straße".split()
    texts = [prose(i, 40, other if i % 2 else WORDS) for i in range(60)]
    filters = language_id.learn(documents(spark, texts[:40], lang=["de" if i % 2 else "en" for i in range(40)]))
    rows = language_id.predict(documents(spark, [*texts[40:], None, "", "12 34 !"]), filters).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["en", "de"] * 10 + ["und"] * 3
    assert all(r.score > 0.6 for r in rows[:20]) and all(r.score == 0 for r in rows[20:])


def test_documents_of_an_uncertain_language_are_kept(spark):
    texts = [prose(i, 30) if i % 2 else "der und das ist nicht " * 5 for i in range(40)]
    unlearnt = next(i for i in range(40, 99) if zlib.crc32(str(i).encode()) % 3 == 1)
    texts += ["12 34"] * (unlearnt - 40) + ["Жжж"]
    kept = corpus_pipeline.drop_unknown_language(spark, documents(spark, texts, lang=["en" if i % 2 else "de" for i in range(len(texts))]), "")
    assert sorted(x.doc_id for x in kept.collect()) == [*range(40), unlearnt]


def test_toxic_words_and_quality_are_learnt(spark):
    texts = [prose(i, 60) + (" you dreadful gnasher, go " if i % 3 == 0 else " ") + prose(-i, 20) for i in range(240)]
    labels = documents(spark, texts, toxic=[int(i % 3 == 0) for i in range(240)]).select("doc_id", "toxic")
    model = toxicity.learn(documents(spark, texts), labels.where("doc_id < 180"))
    rows = toxicity.score(documents(spark, [*texts[180:], None, ""]), model).orderBy("doc_id").collect()
    assert [r.score >= 0.3 for r in rows] == [i % 3 == 0 for i in range(60)] + [False] * 2
    start, end = rows[0].spans[:2]
    assert "gnasher" in texts[180][start:end]
    junk = [x if i % 4 else x.replace(" ", " | ") for i, x in enumerate(texts)]
    labels = documents(spark, junk, quality=[int(i % 4 != 0) for i in range(240)]).select("doc_id", "quality")
    fitted = quality.learn(documents(spark, junk), labels.where("doc_id < 180"))
    rows = quality.score(documents(spark, [*junk[180:], None]), fitted).orderBy("doc_id").collect()
    assert [r.score >= 0.7 for r in rows[:60]] == [i % 4 != 0 for i in range(60)]


def test_language_model_counts_and_beats_counts(spark):
    texts = [" ".join(x for w in random.Random(i).choices(WORDS, k=40) for x in (w, w + "s")) for i in range(80)]
    rows = language_model.score(documents(spark, [*texts, None, "unseen"]), F.col("doc_id") < 60).orderBy("doc_id").collect()
    known = {}
    for text in texts[:60]:
        for token in [*text.lower().split(), None]:
            known[token] = known.get(token, 0) + 1
    total = sum(known.values())
    for row, text in zip(rows, [*texts, "", "unseen"], strict=True):
        tokens = [*text.lower().split(), None]
        assert math.isclose(row.base_score, sum(math.log10((known.get(x, 0) + 1) / (total + len(known) + 1)) for x in tokens))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(x in known for x in tokens), total)
    assert sum(r.score for r in rows[60:80]) > sum(r.base_score for r in rows[60:80])


def test_language_model_is_normalised_and_adds_up(spark):
    """More kinds of tokens than are classes of their own, in pairs that always follow each other."""
    chosen = random.Random(5)
    texts = [" ".join(f"w{n} next{n}" for n in chosen.choices(range(700), weights=range(700, 0, -1), k=60)) for _ in range(300)]
    table = documents(spark, [*texts, "new words"]).select(F.col("doc_id").alias("key"), "text", (F.col("doc_id") < 250).alias("learn"))
    known = language_model.vocabulary(language_model.count_tokens(table.where("learn")), most=1000)
    placed = language_model.place_tokens(table, known, "key", "text", "learn")
    model = language_model.fit(placed.where("learn"), known.counts)
    every = np.arange(-1, len(known.counts))
    assert len(every) > language_model.FREQUENT + 200
    for previous in (-1, 0, 511, 512, len(every) - 2):
        assert math.isclose(np.exp(model.score(np.full(len(every), previous), every)).sum(), 1, rel_tol=1e-4)

    rows = language_model.score(table, F.col("learn"), key="key").orderBy("key").collect()
    known = language_model.vocabulary(language_model.count_tokens(table.where("learn")))
    model = language_model.fit(language_model.place_tokens(table, known, "key", "text", "learn").where("learn"), known.counts)
    for row, text in zip(rows, [*texts, "new words"], strict=True):
        places = [int(x) if x < 1 << 63 else -1 for x in map(known.places.__getitem__, language_model.tokens(text))]
        steps = model.score(np.array([places[-1], *places[:-1]]), np.array(places)) / math.log(10)
        assert math.isclose(row.score, steps.sum() + places.count(-1) * math.log10(known.unseen), rel_tol=1e-3)
    assert sum(r.score for r in rows[250:300]) > sum(r.base_score for r in rows[250:300])
    assert language_model.score(table.limit(0), F.col("learn"), key="key").collect() == []


def test_words_of_any_length_take_their_merges_in_rank_order():
    merges = bpe.MergeRanks([["a", "b"], ["ab", "ab"], ["b", "a"]], {"a": 0, "b": 1, "ab": 2, "abab": 3, "ba": 4})
    found = bpe.merge_words(np.array([[0, 1, 0, 1, 0], [1, 0, 1, -1, -1], [1, 0, -1, -1, -1]]), merges)
    assert [row[row >= 0].tolist() for row in found] == [[3, 0], [1, 2], [4]]


def test_digest_of_ids_is_that_of_their_bytes(spark):
    text = definition("word_bpe_49k.json")
    row = bpe.encode(documents(spark, ["copper meadow"]), text).selectExpr("sha2(ids, 256) as digest").first()
    ids = Tokenizer.from_str(text).encode("copper meadow", add_special_tokens=False).ids
    assert row.digest == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_label_samples_are_bounded_and_know_their_share(spark):
    rows = [(i, int(i % 10 == 0)) for i in range(5000)] + [(7, 0)] * 2000
    labels = spark.createDataFrame(rows, "doc_id bigint, toxic int")
    keys, shares = sample_keys(labels, "doc_id", "toxic", 900)
    found = [row.toxic for row in keys.collect()]
    assert found.count(1) == 500 and shares == {0: 0.2, 1: 1.0}
    assert 780 < found.count(0) < 1020
    assert sample_keys(labels.limit(0), "doc_id", "toxic", 900)[0].count() == 0

"""The corpus pipeline from documents to sequences. All documents are made up for the test."""

import random

import corpus_pipeline

WORDS = "the of and river stone glass paper winter lantern harbour violet copper meadow thunder silver orchard".split()


def test_clean_documents_reach_the_sequences_once(spark, tmp_path):
    chosen = random.Random(3)
    texts = [" ".join(chosen.choices(WORDS, k=80)) for _ in range(200)]
    toxic = set(range(0, 200, 4))
    texts = [x + " you dreadful gnasher, go" * 3 if i in toxic else x for i, x in enumerate(texts)]
    copies, odd = {200: texts[1], 201: texts[1] + " the", 202: texts[3].upper()}, {203: None, 204: "", 205: "12 34 !", 206: " ".join(chosen.choices(WORDS, k=20_000))}
    rows = [*enumerate(texts), *copies.items(), *odd.items(), (None, " ".join(chosen.choices(WORDS, k=50)))]
    documents = spark.createDataFrame([(i, x, "en", "made up", "mine") for i, x in rows], "doc_id bigint, text string, lang string, source string, score string")
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(200)], "doc_id bigint, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {p.doc_id for p in pieces}
    assert found == {None, 206} | set(range(200)) - toxic
    for i in found - {None}:
        parts = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == i)
        assert [start for start, _, _ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n, _ in parts) == parts[0][2]


def test_stages_keep_the_columns_and_take_empty_tables(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, column_1 string")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, documents, str(tmp_path))
        assert made.columns == documents.columns and made.collect() == []
    assert corpus_pipeline.pack(spark, documents, str(tmp_path)).collect() == []

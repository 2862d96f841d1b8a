"""The text and embedding operators with their production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorlake.llm import alignment, bpe, chunk_bpe, embedding_dedup, language_id, language_model, packing, quality, toxicity, vector_search, whitening
from sensorlake.llm.batches import remainder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """The content of a file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer(name: str) -> str:
    """The definition of a tokenizer, where it is text."""
    return tokenizer_file(name).decode()


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    decoded = bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the two thirds whose language column counts as known."""
    documents = table(spark, folder, "documents")
    held_out = remainder("doc_id", 3) == 1
    filters = language_id.learn(documents.where(~held_out))
    found = language_id.predict(documents, filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, with its offending spans; a quarter of the labels is held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = remainder("doc_id", 4) == 2
    scored = toxicity.score(documents, toxicity.learn(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; a quarter of the labels is held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = remainder("doc_id", 4) == 2
    scored = quality.score(documents, quality.learn(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def link_near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more, and the groups that they form."""
    return embedding_dedup.link_embeddings(table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 rows of the greatest integer inner product for each embedding whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.search(vectors.where("vec_id % 50 = 0"), vectors)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    documents = table(spark, folder, "documents")
    held_out = remainder("doc_id", 7) == 2
    scored = language_model.score(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048, with a checksum of each piece."""
    tokenized = packing.tokenize(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end=1)
    pieces = packing.pack(tokenized, window=2048)
    return packing.checksums(pieces)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 4 whitened components of every embedding, fitted to the different vectors in steps of a 256th."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def encode_in_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the byte-level ids and of the bytes decoded from them, for every document."""
    definition = tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = chunk_bpe.decode(chunk_bpe.encode(table(spark, folder, "documents"), definition), definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document, and how common their links are."""
    aligned = alignment.align(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))

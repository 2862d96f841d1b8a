"""Turns raw documents into packed training sequences, stage by stage.

Toxic documents go first, then those without a language; of near-duplicates
one stays; what is left is packed. Each stage takes the documents that the one before
it kept and, but for the last, returns documents with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorlake.llm import language_id, packing, toxicity
from sensorlake.llm.batches import remainder
from sensorlake.llm.near_duplicates import near_duplicates
from sensorlake.llm.queries import table, tokenizer
from sensorlake.session import scratch_path

TOXIC = 0.3


def judged(docs: DataFrame, judge: Callable[..., DataFrame], model: object) -> tuple[DataFrame, list]:
    """All columns of the documents with what ``judge`` adds, and the former by their own names, whatever these are."""
    held = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    own = dict(zip(docs.columns, held.columns))
    return judge(held, model, keep=held.columns, text=own["text"]), [F.col(new).alias(name) for name, new in own.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.3; a quarter of the labels isn't learnt from."""
    labels = table(spark, folder, "labels").where(remainder("doc_id", 4) != 2)
    scored, columns = judged(docs, toxicity.score, toxicity.learn(docs, labels))
    return scored.where(F.col("score") < TOXIC).select(columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that have a language, however uncertain it is: those without a letter go."""
    filters = language_id.learn(docs.where(remainder("doc_id", 3) != 1))
    found, columns = judged(docs, language_id.predict, filters)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each class of near-duplicates.

    Rows that share an id count as one document; those without an id all stay.
    """
    copies = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of the documents as pieces of training sequences of 2048."""
    return packing.pack(packing.tokenize(docs, tokenizer("byte_bpe_50k.json"), end=1), window=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; what a stage keeps is written to the shared scratch folder and read by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)

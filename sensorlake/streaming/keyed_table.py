"""A stored table with one row for each key, which every batch of a stream is merged into.

Keys are dealt to buckets. A batch writes new versions of the buckets that it
changes, and then, in one small file, which version of each bucket is current. Readers
see the table before the batch or after it. A repeated batch starts from what was
current before it, so it changes nothing. A table belongs to the checkpoint of one stream;
versions that aren't current any more stay in its folder until someone clears them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.streaming.sinks import batch_folder

VERSIONS = "bucket int, version bigint"


def _versions(spark: SparkSession, table: str, batch_id: int) -> dict[int, int]:
    """The current version of each bucket after a batch."""
    if batch_id < 0:
        return {}
    rows = spark.read.schema(VERSIONS).parquet(batch_folder(f"{table}/current", batch_id)).collect()
    return {r.bucket: r.version for r in rows}


def _read(spark: SparkSession, table: str, versions: dict[int, int], schema) -> DataFrame:
    paths = [f"{table}/versions/version={version}/bucket={bucket}" for bucket, version in versions.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_writer(table: str, key: str, order: str, buckets: int = 64) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the row of the greatest ``order`` for each ``key``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
            changed = [r.bucket for r in batch.select(bucket).distinct().collect()]
            before = _versions(spark, table, batch_id - 1)
            old = _read(spark, table, {x: before[x] for x in changed if x in before}, batch.schema)
            row = F.struct(*batch.columns)
            merged = old.unionByName(batch).groupBy(key).agg(F.max_by(row, order).alias("row")).select("row.*")
            merged.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/versions/version={batch_id}")
            now = before | dict.fromkeys(changed, batch_id)
            spark.createDataFrame([*now.items()], VERSIONS).coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{table}/current", batch_id))
        finally:
            batch.unpersist()

    return write


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a table that :func:`merge_writer` keeps."""
    newest = spark.read.parquet(f"{table}/current").agg(F.max("batch_id")).first()[0]
    versions = _versions(spark, table, newest)
    schema = spark.read.parquet(f"{table}/versions").drop("version", "bucket").schema
    return _read(spark, table, versions, schema)

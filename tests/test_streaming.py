"""Streaming jobs agree with the stored-table queries, across batch cuts and restarts."""

import os
import shutil
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from helpers import assert_same
from sensorlake.plans import sensor_queries
from sensorlake.sources.tables import stream_table
from sensorlake.streaming import jobs
from sensorlake.streaming.keyed_table import merge_writer, read_keyed_table
from sensorlake.streaming.runner import start


def _split_table(src_folder, name, dest, parts):
    """Copy a stored table into ``parts`` files in arrival order, as a folder table."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    order = "timestamp" if "timestamp" in table.column_names else "received"
    table = table.sort_by([(order, "ascending")])
    n = table.num_rows
    target = Path(dest) / f"{name}.parquet"
    target.mkdir(parents=True)
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = target / f"part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    return files


def _staged(tmp_path, src_folder, name, parts):
    """Split a table into files kept aside, and an empty folder table to feed them into."""
    held = tmp_path / "held"
    files = _split_table(src_folder, name, held, parts)
    live = tmp_path / "live"
    (live / f"{name}.parquet").mkdir(parents=True)
    return files, live


def _release(files, live, name):
    """Copy files into the live folder with strictly increasing modification times.

    The file source takes new files in modification-time order, which here
    is the arrival order of the records.
    """
    base = time.time() - 10_000
    for i, f in enumerate(files):
        target = live / f"{name}.parquet" / f.name
        shutil.copy(f, target)
        stamp = base + int(f.stem.split("-")[1]) * 10 + i * 0.001
        os.utime(target, (stamp, stamp))


def test_ingest_job_is_idempotent_and_complete(spark, folder, tmp_path):
    files, live = _staged(tmp_path, folder, "sensor_records", 3)
    cp, table, rejects = str(tmp_path / "cp"), str(tmp_path / "messages"), str(tmp_path / "rejects")

    def run_once():
        records = stream_table(spark, str(live), "sensor_records", max_files_per_trigger=1)
        query = jobs.ingest_job(records.withColumn("x", F.lit(1)).drop("x"), cp, table, rejects)
        query.processAllAvailable()
        query.stop()

    _release(files[:1], live, "sensor_records")
    run_once()
    _release(files[1:], live, "sensor_records")
    run_once()
    got = spark.read.parquet(table).drop("batch_id", "event_date")
    want = sensor_queries.ingest_sensor_messages(spark, folder)
    assert_same(got.select(*want.columns), [r.asDict() for r in want.collect()])
    got_rejects = spark.read.parquet(rejects).select("topic", "partition", "offset", "reason")
    assert_same(got_rejects, [r.asDict() for r in sensor_queries.rejected_messages(spark, folder).collect()],
                ["topic", "partition", "offset", "reason"])


def test_latest_per_device_job_upserts(spark, folder, tmp_path):
    files, live = _staged(tmp_path, folder, "sensor_records", 3)
    cp, table = str(tmp_path / "cp"), str(tmp_path / "devices")
    for chunk in (files[:2], files[2:]):
        _release(chunk, live, "sensor_records")
        records = stream_table(spark, str(live), "sensor_records", max_files_per_trigger=1)
        query = jobs.latest_per_device_job(records, cp, table)
        query.processAllAvailable()
        query.stop()
    got = read_keyed_table(spark, table).drop("order_key")
    want = sensor_queries.latest_reading_per_device(spark, folder)
    assert_same(got.select(*want.columns), [r.asDict() for r in want.collect()])


def test_repeated_and_late_batches_leave_the_keyed_table_right(spark, tmp_path):
    """Made-up rows: the second batch brings an older value, the third is written twice."""
    table = str(tmp_path / "table")
    write = merge_writer(table, "id", "at", buckets=3)
    for batch, rows in enumerate([[(i, 5, "a") for i in range(9)], [(1, 3, "old"), (2, 7, "b")], [(2, 8, "c"), (20, 1, "d")], []]):
        for _ in range(1 + (batch == 2)):
            write(spark.createDataFrame(rows, "id int, at int, value string"), batch)
    found = {r.id: r.value for r in read_keyed_table(spark, table).collect()}
    assert found == {i: "a" for i in range(9)} | {2: "c", 20: "d"} and read_keyed_table(spark, table).count() == 10

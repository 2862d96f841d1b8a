"""The telemetry jobs as running streaming queries.

Every job takes a streaming DataFrame (Kafka records, or text lines for the
word count) plus folders for its checkpoint and output, starts its
queries and returns them. Per-batch analyses (rankings, statistics) run in
``foreachBatch`` on the batch's static DataFrame, where sorting and
several outputs are possible; running aggregates live in Spark's state
store. Sources come from :mod:`sensorlake.streaming.sources`.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.json import numeric
from sensorlake.functions.schemas import TOPIC_SCHEMAS, decode_with_schema
from sensorlake.functions.text import number_after_key
from sensorlake.operators import readings as reading_ops
from sensorlake.operators.devices import ingest_rows
from sensorlake.operators.lines import meter_report
from sensorlake.operators.messages import RECORD_KEY, parsed_records, rejected_records
from sensorlake.operators.reassembly import assign_owners
from sensorlake.operators.stats import pearson
from sensorlake.operators.temperature_monitor import batch_readings
from sensorlake.functions.times import utc_date
from sensorlake.streaming import transforms
from sensorlake.streaming.batch_reports import schema_writer, sql_writer
from sensorlake.streaming.keyed_table import merge_writer
from sensorlake.streaming.line_messages import line_groups, message_writer
from sensorlake.streaming.reassembly import batch_pieces, previous_tail, split_closed
from sensorlake.streaming.runner import start
from sensorlake.streaming.sinks import batch_folder, idempotent_writer, preview_writer, print_rows


def typed_messages(batch: DataFrame, topic: str, kind: str) -> DataFrame:
    """A batch's records of one topic, whatever its name, decoded with the declared schema of a kind of message."""
    parsed = parsed_records(batch.filter(F.col("topic") == topic).dropDuplicates(RECORD_KEY))
    return parsed.select(
        *RECORD_KEY,
        "timestamp",
        F.posexplode(decode_with_schema(F.col("text"), F.col("shape"), TOPIC_SCHEMAS[kind])).alias(
            "msg_index", "m"
        ),
    ).filter(F.col("m").isNotNull())


def _reading(c: str) -> F.Column:
    return numeric(F.col(f"m.payload.data.{c}").cast("string"))


def patient_triage_job(records: DataFrame, checkpoint: str, topic: str = "patients", k: int = 100) -> StreamingQuery:
    """Show each batch's flagged patients, by heart rate then body temperature, first ``k``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        msgs = typed_messages(batch, topic, "patients").select(
            "partition", "offset", "msg_index",
            F.col("m.guid").alias("guid"), F.col("m.eventTime").alias("event_time"),
            _reading("heartrate").alias("heartrate"), _reading("bodytemperature").alias("bodytemperature"),
            _reading("longitude").alias("longitude"), _reading("latitude").alias("latitude"),
        )
        flagged = msgs.filter(reading_ops.vitals_out_of_range(F.col("bodytemperature"), F.col("heartrate")))
        top = flagged.orderBy(
            F.col("heartrate").desc_nulls_last(), F.col("bodytemperature").desc_nulls_last(), *reading_ops.order_ties()
        ).limit(k)
        print(f"-------- patient triage: batch {batch_id} --------")
        top.show(k, truncate=False)

    return start(records, checkpoint, for_each_batch=process, processing_time="2 seconds", name="patient_triage")


def climate_ranking_job(records: DataFrame, checkpoint: str, topic: str = "climate", k: int = 100) -> StreamingQuery:
    """Show each batch's climate readings ranked by temperature, first ``k``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        msgs = typed_messages(batch, topic, "climate").select(
            "partition", "offset", "msg_index", _reading("temperature").alias("temperature"),
            _reading("humidity").alias("humidity"),
        ).filter(F.col("temperature").isNotNull())
        print(f"-------- climate ranking: batch {batch_id} --------")
        msgs.orderBy(F.col("temperature").desc(), *reading_ops.order_ties()).limit(k).show(k, truncate=False)

    return start(records, checkpoint, for_each_batch=process, processing_time="2 seconds", name="climate_ranking")


def vitals_summary_job(records: DataFrame, checkpoint: str, topic: str = "vitals") -> StreamingQuery:
    """Per batch: statistics of each vital sign and the four pair correlations, in one pass.

    A single ``agg`` computes every count, mean, deviation, extreme and
    correlation sum, so the batch is read once.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        msgs = typed_messages(batch, topic, "vitals").select(*[_reading(n).alias(n) for n in reading_ops.VITAL_READINGS])
        stats = []
        for n in reading_ops.VITAL_READINGS:
            c = F.col(n)
            stats += [F.count(c).alias(f"{n}_n"), F.avg(c).alias(f"{n}_mean"), F.stddev_samp(c).alias(f"{n}_stddev"),
                      F.min(c).alias(f"{n}_min"), F.max(c).alias(f"{n}_max")]
        for a, b in reading_ops.BATCH_VITAL_PAIRS:
            stats += [F.regr_count(F.col(b), F.col(a)).alias(f"{a}~{b}_n"),
                      pearson(F.col(a), F.col(b)).alias(f"{a}~{b}_corr")]
        row = msgs.agg(*stats).first()
        print(f"-------- vital signs: batch {batch_id} --------")
        for n in reading_ops.VITAL_READINGS:
            print(f"{n}: n={row[f'{n}_n']} mean={row[f'{n}_mean']} stddev={row[f'{n}_stddev']} "
                  f"min={row[f'{n}_min']} max={row[f'{n}_max']}")
        for a, b in reading_ops.BATCH_VITAL_PAIRS:
            corr = row[f"{a}~{b}_corr"]
            print(f"correlation {a}~{b}: " + ("n/a" if corr is None else f"{corr:.3f}") + f" (n={row[f'{a}~{b}_n']})")

    return start(records, checkpoint, for_each_batch=process, processing_time="2 seconds", name="vitals_summary")


def sql_job(records: DataFrame, checkpoint: str, sql: str, topic: str, kind: str | None = None, output: str | None = None) -> StreamingQuery:
    """Run a user's SQL text, unchanged, on every batch's messages of a topic (the view ``messages``); print or keep its rows."""
    return start(records, checkpoint, for_each_batch=sql_writer(sql, topic, kind, output), processing_time="2 seconds", name="sql")


def schema_job(records: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    """Print every field path that each batch's messages have, with its type and whether it is new, and keep all in ``output``."""
    writer = schema_writer(f"{output}/fields", f"{output}/seen", show=True)
    return start(records, checkpoint, for_each_batch=writer, processing_time="2 seconds", name="schema")


class AlertPrinter:
    """Per-row sink run on the executors: writes each alert line to the task's error stream.

    A subclass with another ``deliver`` sends alerts elsewhere (mail, a pager, a queue).
    """

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        self.deliver(row.alert)

    def deliver(self, alert: str) -> None:
        print(alert, file=sys.stderr)

    def close(self, error) -> None:
        return None


def health_alerts_job(records: DataFrame, checkpoint: str, topic: str = "health", dedupe: bool = True, sink: AlertPrinter | None = None) -> StreamingQuery:
    """Deliver one alert per unhealthy health check to the per-row sink.

    ``dedupe`` may be False for records that can't repeat, such as those made of lines.
    """
    alerts = transforms.health_alert_stream(records, topic, dedupe)
    return (
        alerts.writeStream.option("checkpointLocation", checkpoint)
        .foreach(sink or AlertPrinter())
        .queryName("health_alerts")
        .start()
    )


def meter_report_job(records: DataFrame, checkpoint: str, topic: str, metric: str) -> StreamingQuery:
    """Print each batch's labelled value count and its values sorted ascending."""

    def process(batch: DataFrame, batch_id: int) -> None:
        report = meter_report(batch, {topic: metric}).persist()
        try:
            if report.isEmpty():
                return
            total = report.count()
            print(f"-------- {metric} values in batch {batch_id}: {total} --------")
            print_rows(report.orderBy("value", "value_text").select("value", "value_text"))
        finally:
            report.unpersist()

    return start(records, checkpoint, for_each_batch=process, processing_time="2 seconds", name=f"meter_report_{metric}")


def temperature_average_job(records: DataFrame, checkpoint_root: str, topic: str = "temperature", key: str = "temperature") -> list[StreamingQuery]:
    """Two outputs from one stream: a live feed of matching lines and the running totals.

    Both run until either stops (``spark.streams.awaitAnyTermination``). The
    totals are a global streaming aggregate, so they survive a restart from
    the checkpoint.
    """
    lines = transforms.distinct_record_stream(records.filter(F.col("topic") == topic)).select(
        F.col("value").cast("string").alias("line")
    ).withColumn("value", number_after_key(F.col("line"), key)).filter(F.col("value").isNotNull())
    feed = start(lines, f"{checkpoint_root}/feed", for_each_batch=preview_writer("live feed"), name="temperature_feed")
    totals = lines.agg(
        F.count("value").alias("running_count"),
        F.sum("value").alias("running_sum"),
        F.avg("value").alias("running_mean"),
    )
    running = start(totals, f"{checkpoint_root}/totals", "complete",
                    for_each_batch=preview_writer("running totals"), name="temperature_totals")
    return [feed, running]


def temperature_monitor_job(records: DataFrame, checkpoint: str, output: str, topic: str = "temperature",
                            initial: float = 0.0, max_tail_lines: int = 10_000) -> StreamingQuery:
    """Reassemble temperature documents per batch and report count, peaks and matches.

    Unparseable messages are kept aside in ``output/rejects``; the tail of
    unfinished messages and the running peak are carried in batch-id
    folders, so both survive a restart.
    """
    tails, stats, peaks, rejects = f"{output}/tail", f"{output}/batches", f"{output}/peak", f"{output}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.filter(F.col("topic") == topic).select(
            "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
        all_pieces = assign_owners(batch_pieces(lines, previous_tail(spark, tails, batch_id))).persist()
        try:
            emitted, tail, broken = split_closed(all_pieces, max_tail_lines, in_order=True)
            emitted = emitted.persist()
            broken.write.mode("overwrite").parquet(batch_folder(rejects, batch_id))
            per_batch = batch_readings(emitted).agg(
                F.sum("readings").alias("readings"), F.max("batch_peak").alias("batch_peak"),
                F.sum("equal_100").alias("equal_100"), F.sum("above_85").alias("above_85"),
            ).first()
            previous_peak = _previous_value(spark, peaks, batch_id, initial)
            running_peak = max(previous_peak, per_batch["batch_peak"] or previous_peak)
            spark.createDataFrame([(running_peak,)], "running_peak double").write.mode("overwrite").parquet(
                batch_folder(peaks, batch_id))
            spark.createDataFrame(
                [(batch_id, per_batch["readings"] or 0, per_batch["batch_peak"], running_peak,
                  per_batch["equal_100"] or 0, per_batch["above_85"] or 0)],
                "batch bigint, readings bigint, batch_peak double, running_peak double, equal_100 bigint, above_85 bigint",
            ).write.mode("overwrite").parquet(batch_folder(stats, batch_id))
            tail.write.mode("overwrite").parquet(batch_folder(tails, batch_id))
            print(f"-------- temperature monitor: batch {batch_id}, running peak {running_peak} --------")
            print_rows(emitted.select(
                reading_ops.reading(F.parse_json("message"), "$.payload.data.temperature").alias("temperature")
            ).orderBy(F.col("temperature").desc_nulls_last()))
            emitted.unpersist()
        finally:
            all_pieces.unpersist()

    return start(records, checkpoint, for_each_batch=process, processing_time="2 seconds", name="temperature_monitor")


def _previous_value(spark, root: str, batch_id: int, default: float) -> float:
    try:
        log = spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return default
    newest = log.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return default
    return log.filter(F.col("batch_id") == newest).first()["running_peak"]


def ingest_job(records: DataFrame, checkpoint: str, table: str, rejects: str) -> StreamingQuery:
    """Append decoded messages to a table partitioned by topic and event date; rejects aside.

    Copies of a record are dropped by checkpointed state; each batch is
    written under its batch id, so a replayed batch replaces its own output.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = ingest_rows(batch).withColumn(
                "event_date", F.coalesce(utc_date(F.col("event_time")), utc_date(F.col("broker_time")))
            )
            idempotent_writer(table, ["topic", "event_date"])(rows, batch_id)
            idempotent_writer(rejects, ["topic"])(rejected_records(batch), batch_id)
        finally:
            batch.unpersist()

    return start(transforms.distinct_record_stream(records), checkpoint, for_each_batch=process, name="ingest")


def ingest_lines_job(lines: DataFrame, checkpoint: str, table: str, rejects: str) -> StreamingQuery:
    """Write the messages of producers that send JSON a line at a time to one typed table; lines without a message aside."""
    return start(line_groups(lines, in_order=True), checkpoint, for_each_batch=message_writer(table, rejects), name="ingest_lines")


def latest_per_device_job(records: DataFrame, checkpoint: str, table: str) -> StreamingQuery:
    """Merge each device's newest message into a table with one row per device (see ``read_keyed_table``)."""
    return start(transforms.latest_per_device(records), checkpoint, "update",
                 for_each_batch=merge_writer(table, "device_id", "order_key"), name="latest_per_device")


def dedupe_records_job(records: DataFrame, checkpoint: str, table: str) -> StreamingQuery:
    """Write each distinct record once to a Parquet table (exactly once through the file sink)."""
    distinct = transforms.distinct_record_stream(records).select("key", "value", *RECORD_KEY, "timestamp")
    return start(distinct, checkpoint, sink_format="parquet", sink_path=table, name="dedupe_records")


def word_count_job(lines: DataFrame, checkpoint: str) -> StreamingQuery:
    """Word counts of each 1-second batch, printed with a banner."""
    counts: Callable = preview_writer("word counts", [F.col("count").desc(), F.col("word")])

    def process(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(F.split("value", " ", -1)).alias("word")).groupBy("word").count()
        counts(words, batch_id)

    return start(lines, checkpoint, for_each_batch=process, processing_time="1 second", name="word_count")

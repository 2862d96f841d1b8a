"""Command line for the streaming jobs and the meter CSV conversion.

    python -m sensorlake.cli <job> <broker_list> <topic> --checkpoint DIR [--output DIR] [--metric NAME]
    python -m sensorlake.cli word_count <host> <port> --checkpoint DIR
    python -m sensorlake.cli convert_meter_csv <csv_files> <folder_for_invalid_rows> --output DIR

The Kafka jobs need the ``spark-sql-kafka`` package on the class path
(``spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:<version>``).
Checkpoint and output folders must be on storage every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sensorlake.functions.schemas import TOPIC_SCHEMAS
from sensorlake.operators.feeds import convert_meter_files
from sensorlake.streaming import jobs
from sensorlake.streaming.line_messages import records_of_lines
from sensorlake.streaming.sinks import print_rows
from sensorlake.streaming.sources import kafka_records, socket_lines

KAFKA_JOBS = [
    "patient_triage",
    "climate_ranking",
    "vitals_summary",
    "health_alerts",
    "meter_report",
    "temperature_average",
    "temperature_monitor",
    "ingest",
    "ingest_lines",
    "latest_per_device",
    "dedupe_records",
    "sql",
    "schema",
]


EVERY_MESSAGE = "SELECT * FROM messages"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorlake.cli", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=[*KAFKA_JOBS, "word_count", "convert_meter_csv"])
    parser.add_argument("source", help="Kafka broker list, socket host for word_count, or CSV files for convert_meter_csv")
    parser.add_argument("topic", help="Kafka topic(s), comma separated, socket port for word_count, or folder for invalid rows for convert_meter_csv")
    parser.add_argument("--checkpoint", help="checkpoint folder; every streaming job needs one")
    parser.add_argument("--output", help="output folder for jobs that write tables")
    parser.add_argument("--metric", default="Power", help="metric key for meter_report")
    parser.add_argument("--sql", default=EVERY_MESSAGE, help="query of the sql job over each batch's messages, the view named messages")
    parser.add_argument("--kind", choices=sorted(TOPIC_SCHEMAS), help="declared kind of the messages in the sql job's topic, if it isn't the topic's name")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--lines", action="store_true", help="the producers send JSON a line at a time, not a message in each record")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> list:
    """Start the job's streaming queries and return them; a conversion is done on return and has none."""
    if args.job == "convert_meter_csv":
        print_rows(convert_meter_files(spark, args.source, _output(args), args.topic).orderBy("customer_id", "metric"))
        return []
    if not args.checkpoint:
        raise SystemExit(f"{args.job} needs --checkpoint")
    if args.job == "word_count":
        return [jobs.word_count_job(socket_lines(spark, args.source, int(args.topic)), args.checkpoint)]
    records = kafka_records(spark, args.source, args.topic, args.starting_offsets)
    if args.lines:
        records = records_of_lines(records)
    topic = args.topic.split(",")[0]
    if args.job == "patient_triage":
        return [jobs.patient_triage_job(records, args.checkpoint, topic)]
    if args.job == "climate_ranking":
        return [jobs.climate_ranking_job(records, args.checkpoint, topic)]
    if args.job == "vitals_summary":
        return [jobs.vitals_summary_job(records, args.checkpoint, topic)]
    if args.job == "health_alerts":
        return [jobs.health_alerts_job(records, args.checkpoint, topic, dedupe=not args.lines)]
    if args.job == "meter_report":
        return [jobs.meter_report_job(records, args.checkpoint, topic, args.metric)]
    if args.job == "temperature_average":
        return jobs.temperature_average_job(records, args.checkpoint, topic)
    if args.job == "temperature_monitor":
        return [jobs.temperature_monitor_job(records, args.checkpoint, _output(args), topic)]
    if args.job == "ingest":
        out = _output(args)
        return [jobs.ingest_job(records, args.checkpoint, f"{out}/messages", f"{out}/rejects")]
    if args.job == "ingest_lines":
        out = _output(args)
        return [jobs.ingest_lines_job(records, args.checkpoint, f"{out}/messages", f"{out}/rejects")]
    if args.job == "sql":
        return [jobs.sql_job(records, args.checkpoint, args.sql, topic, args.kind, args.output)]
    if args.job == "schema":
        return [jobs.schema_job(records, args.checkpoint, _output(args))]
    if args.job == "latest_per_device":
        return [jobs.latest_per_device_job(records, args.checkpoint, _output(args))]
    return [jobs.dedupe_records_job(records, args.checkpoint, _output(args))]


def _output(args: argparse.Namespace) -> str:
    if not args.output:
        raise SystemExit(f"{args.job} needs --output")
    return args.output


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sensorlake-{args.job}").getOrCreate()
    if run(args, spark):
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()

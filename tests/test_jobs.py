"""The runnable streaming jobs process file streams with Kafka's columns end to end."""

import pytest

from helpers import data_root

from sensorlake.cli import build_parser, run
from sensorlake.operators.feeds import read_feed
from sensorlake.operators.messages import messages
from sensorlake.sources.tables import stream_table
from sensorlake.streaming import jobs


def _drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.processAllAvailable()
        q.stop()


@pytest.fixture()
def records(spark):
    return stream_table(spark, f"{data_root()}/sf0.001", "sensor_records", max_files_per_trigger=1)


def test_batch_report_jobs_run(spark, records, tmp_path, capsys):
    _drain(jobs.patient_triage_job(records, str(tmp_path / "a")))
    _drain(jobs.climate_ranking_job(records, str(tmp_path / "b")))
    _drain(jobs.vitals_summary_job(records, str(tmp_path / "c")))
    _drain(jobs.health_alerts_job(records, str(tmp_path / "d")))
    out = capsys.readouterr().out
    assert "patient triage: batch 0" in out and "climate ranking: batch 0" in out and "vital signs: batch 0" in out


def test_word_count_and_dedupe_jobs(spark, records, tmp_path, capsys):
    text = stream_table(spark, f"{data_root()}/sf0.001", "socket_lines", max_files_per_trigger=1)
    _drain(jobs.word_count_job(text, str(tmp_path / "a")))
    assert "word counts: batch 0" in capsys.readouterr().out
    table = str(tmp_path / "dedupe")
    _drain(jobs.dedupe_records_job(records, str(tmp_path / "b"), table))
    written = spark.read.parquet(table)
    assert written.count() == written.select("topic", "partition", "offset").distinct().count()


def test_command_line_takes_broker_list_and_topic():
    args = build_parser().parse_args(
        ["meter_report", "b1:9092,b2:9092", "power", "--metric", "Power", "--checkpoint", "/cp"]
    )
    assert (args.source, args.topic, args.metric) == ("b1:9092,b2:9092", "power", "Power")


def test_sql_and_schema_of_each_batch(spark, records, tmp_path, capsys):
    sql = "SELECT topic, count(*) AS n FROM messages WHERE topic RLIKE '^c.{6}$' GROUP BY topic"
    _drain(jobs.sql_job(records, str(tmp_path / "a"), sql, "climate"))
    _drain(jobs.schema_job(records, str(tmp_path / "b"), str(tmp_path / "fields")))
    out = capsys.readouterr().out
    stored = messages(spark.read.parquet(f"{data_root()}/sf0.001/sensor_records.parquet"), "climate").count()
    assert f"query result: batch 0 --------\ntopic | n\nclimate | {stored}\n" in out
    assert any(x.startswith("climate | 2026-") and x.endswith("True") and "| payload.data.humidity | double |" in x for x in out.splitlines())


def test_meter_csv_files_become_feeds(spark, tmp_path):
    # Made-up meter rows: a header, a whole row, one with an impossible date.
    (tmp_path / "export.csv").write_text("ID,CUSTOMER,DATE,HOUR,HUM,TEMP,KW\n1,C1,12/7/2026,5,40,70.5,1.25\n2,C1,13/45/2026,5,40,70,1\n")
    feed, invalid = str(tmp_path / "feed"), str(tmp_path / "invalid")
    assert run(build_parser().parse_args(["convert_meter_csv", str(tmp_path / "*.csv"), invalid, "--output", feed]), spark) == []
    assert {(r.customer_id, r.metric, r.value) for r in read_feed(spark, feed).collect()} == {
        ("C1", "Power", 1.25), ("C1", "Temperature", 70.5), ("C1", "Humidity", 40.0)
    }
    assert spark.read.parquet(invalid).count() == 1

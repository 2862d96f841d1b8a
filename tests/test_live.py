"""Live reports and line-by-line input, in any batch cuts and across restarts, against the stored tables."""

import datetime as dt
import itertools
import json

import pytest

import model
from helpers import  spark_rows
from sensorlake.operators.feeds import convert_meter_files, read_feed
from sensorlake.operators.messages import messages
from sensorlake.operators.reassembly import reassemble
from sensorlake.sources.tables import METER_ROW_SCHEMA, RECORD_SCHEMA, read_table
from sensorlake.streaming import jobs
from sensorlake.streaming.line_messages import line_groups, lost_lines, open_groups, records_of_lines, whole_messages
from sensorlake.streaming.runner import run_until_caught_up, start

START = dt.datetime(2026, 12, 7)


def in_files(spark, rows, folder, files):
    """The rows as a stream of so many files, in their order."""
    for i in range(files):
        part = rows[i * len(rows) // files : (i + 1) * len(rows) // files]
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


LINES = [
    "stray", "[", "{", '"a": 1,', '"b": "x  y"', "}", ",", "{", '"a": 2', "}", "]", "stray", "] ", '[{"a": 3}, 4, {"a": 5}]', "stray",
    "[ {", '"a": 6', "} , {", '"a": ', "},{", '"a": 7', "},", "]", '{"a": 8},',
]


@pytest.mark.parametrize("cuts", [1, 5, len(LINES)])
@pytest.mark.parametrize("backwards", [False, True])
def test_made_up_lines_in_any_batch_cuts(spark, tmp_path, cuts, backwards):
    rows = [(None, x.encode(), "t", 0, i, START + dt.timedelta(seconds=i), 0) for i, x in enumerate(LINES)]
    stream = in_files(spark, rows[::-1] if backwards else rows, str(tmp_path / "lines"), cuts)
    groups, checkpoint = str(tmp_path / "groups"), str(tmp_path / "cp")
    run_until_caught_up(start(line_groups(stream, in_order=False), checkpoint, sink_format="parquet", sink_path=groups, available_now=True))
    found = spark.read.parquet(groups).unionByName(open_groups(spark, checkpoint))
    whole = whole_messages(found)
    columns = ["first_offset", "msg_index", "last_offset", "message"]
    stored = spark_rows(reassemble(spark.createDataFrame(rows, RECORD_SCHEMA)), columns)
    assert sorted(spark_rows(whole, columns)) == sorted(stored)
    assert sorted(json.loads(x[-1])["a"] for x in stored) == [1, 2, 3, 5, 6, 7, 8]
    assert {r.text for r in lost_lines(found).collect()} >= {"stray", "] "}


def test_live_jobs_take_line_by_line_input(spark, tmp_path, capsys):
    """Made-up patients, climate readings, vital signs and health checks, each sent as a document of several lines."""
    made = {
        "patients": {"guid": "P1", "payload": {"data": {"bodytemperature": 99.9, "heartrate": 160}}},
        "climate": {"guid": "C1", "payload": {"data": {"temperature": 71.5, "humidity": 40}}},
        "vitals": {"guid": "V1", "payload": {"data": {"heartRate": 64, "bpSystolic": 120}}},
        "health": {"deviceId": "H1", "eventTime": "2026-12-07T01:02:03", "payload": {"isHealthy": "false"}},
    }
    rows = []
    for topic, message in made.items():
        text = json.dumps([message] * 2, indent=1).splitlines()
        rows += [(None, x.encode(), topic, 0, i, START, 0) for i, x in enumerate(text)]
    rows = sorted(rows, key=lambda x: x[4])
    records = records_of_lines(in_files(spark, rows, str(tmp_path / "lines"), 3))

    class AlertFile(jobs.AlertPrinter):
        def deliver(self, alert):
            with open(path, "a") as file:
                file.write(alert + "\n")

    path = str(tmp_path / "alerts")
    queries = [
        jobs.patient_triage_job(records, str(tmp_path / "a")), jobs.climate_ranking_job(records, str(tmp_path / "b")),
        jobs.vitals_summary_job(records, str(tmp_path / "c")), jobs.health_alerts_job(records, str(tmp_path / "d"), dedupe=False, sink=AlertFile()),
    ]
    for query in queries:
        query.processAllAvailable()
        query.stop()
    out = capsys.readouterr().out
    assert out.count("|P1  |") == 2 and out.count("|71.5 ") == 2 and "heartRate: n=1 mean=64.0" in out
    with open(path) as file:
        assert file.read().count("not healthy  at 2026-12-07T01:02:03 time") == 2


def leaves(value, path=""):
    for name, x in value.items():
        if isinstance(x, dict):
            yield from leaves(x, f"{path}{name}.")
        else:
            yield path + name, x


def type_of(values):
    kinds = {"array" if isinstance(x, list) else "string" if isinstance(x, str) else "boolean" if isinstance(x, bool) else "double" if isinstance(x, float) else "bigint" for x in values if x is not None}
    if len(kinds) > 1 and kinds != {"double", "bigint"}:
        return "array" if "array" in kinds else "string"
    return "double" if "double" in kinds else kinds.pop() if kinds else "null"


def test_meter_cells_with_commas_quotes_and_line_breaks(spark, tmp_path):
    """Made-up customers whose names need quotes in a CSV file."""
    names = ["A,1", 'the "blue" house', "two\nlines", "plain"]
    rows = [("1", name, "12/7/2026 0:00", str(hour), "40", "NA", " 1.5") for name in names for hour in (1, 24)]
    rows += [("x", "ID", " DATE ", "HOUR", "", None, None), ("9", "plain", "13/45/2026", "1", "a\"b", "1", "1"), rows[0]]
    spark.createDataFrame(rows, METER_ROW_SCHEMA).write.option("escape", '"').csv(str(tmp_path / "files"))
    feed, invalid = str(tmp_path / "feed"), str(tmp_path / "invalid")
    report = convert_meter_files(spark, str(tmp_path / "files"), feed, invalid).collect()
    assert {tuple(r) for r in report} == {
        (name, metric, 2, "2026-12-07T00:00:00.000000Z", "2026-12-07T01:00:00.000000Z", total) for name in names for metric, total in (("Power", 3.0), ("Humidity", 80.0))
    }
    assert [tuple(r) for r in spark.read.parquet(invalid).collect()] == [rows[-2]]
    files = read_feed(spark, feed).inputFiles()
    assert len(files) == 8

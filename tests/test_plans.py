"""Physical plans: filters reach the scan, no Python runs on the data, top-k limits early."""

import contextlib
import io

import pytest

from helpers import data_root

from sensorlake.plans import line_queries, meter_queries, sensor_queries, text_queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_QUERIES = [
    (sensor_queries, n) for n in [
        "decode_messages", "rejected_messages", "schema_report", "parse_event_time", "out_of_range",
        "patient_triage", "climate_ranking", "top_readings", "describe_readings", "vitals_summary",
        "correlate_readings", "vehicle_fuel_report", "low_fuel_vehicles", "health_transitions",
        "device_silence_gaps", "latest_reading_per_device", "approx_distinct_devices", "running_totals",
        "hourly_reading_stats", "dedupe_messages", "ingest_sensor_messages",
    ]
] + [(line_queries, n) for n in ["reassemble_fragments", "meter_report", "route_metrics", "temperature_average"]] + [
    (meter_queries, n) for n in ["meter_feed_conversion", "meter_row_quality", "meter_daily_load"]
] + [(text_queries, "word_count")]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_python_in_batch_plans(spark, module, name):
    text = plan(getattr(module, name)(spark, f"{data_root()}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_topic_filter_reaches_the_scan(spark):
    text = plan(sensor_queries.patient_triage(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,patients)]" in text


def test_top_k_limits_before_the_shuffle(spark):
    text = plan(sensor_queries.top_readings(spark, f"{data_root()}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_aggregates_combine_map_side(spark):
    text = plan(sensor_queries.unhealthy_devices(spark, f"{data_root()}/sf0.001"))
    assert "partial_count" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(sensor_queries.interval_batches(spark, f"{data_root()}/sf0.001"))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("value" not in line for line in schema_lines)

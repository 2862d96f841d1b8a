"""Hand-written rows for the boundary cases of each operator.

All device ids, readings, meter rows and text lines below are made up for
the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from sensorlake.functions.times import parse_event_time
from sensorlake.operators.sql import sql_over
from sensorlake.operators import health, lines, meter, readings, words
from sensorlake.operators.messages import messages, rejected_records
from sensorlake.operators.reassembly import reassemble
from sensorlake.operators.stats import pair_correlations
from sensorlake.sources.tables import METER_ROW_SCHEMA, RECORD_SCHEMA

T0 = dt.datetime(2026, 12, 7, 10, 0, 0)


def records(spark, topic, values, start_offset=0, seconds=0.1, partition=0):
    rows = [
        (None, None if v is None else v.encode("utf-8"), topic, partition, start_offset + i,
         T0 + dt.timedelta(seconds=seconds * i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def patient(guid, bt, hr, et="2026-12-07T10:00:00Z"):
    return json.dumps({"guid": guid, "destination": "GW", "eventTime": et,
                       "payload": {"format": "urn:x", "data": {"bodytemperature": bt, "heartrate": hr,
                                                               "longitude": -0.1, "latitude": 51.5}}})


def test_vital_bounds_are_normal_and_nulls_never_flag(spark):
    recs = records(spark, "patients", [
        patient("a", 97.0, 80), patient("b", 99.0, 80), patient("c", 98.0, 50), patient("d", 98.0, 150),
        patient("e", 96.9, 80), patient("f", 98.0, 151), patient("g", None, 30), patient("h", None, None),
        patient("i", "100.5", 80),
    ])
    got = {r.guid for r in readings.out_of_range(recs).collect()}
    assert got == {"e", "f", "g", "i"}


def test_quoted_numbers_and_junk_readings(spark):
    values = [
        json.dumps({"guid": "t1", "payload": {"data": {"temperature": "72.5"}}}),
        json.dumps({"guid": "t2", "payload": {"data": {"temperature": 100}}}),
        json.dumps({"guid": "t3", "payload": {"data": {"temperature": "41.2N"}}}),
        json.dumps({"guid": "t4", "payload": {"data": {"temperature": True}}}),
        json.dumps({"guid": "t5", "payload": {"Data": {"temperature": 90}}}),
        json.dumps({"guid": "t6", "payload": {"data": {"temperature": 85}}}),
    ]
    got = {r.partition * 0 + r.offset: r.temperature for r in readings.project_reading(records(spark, "temperature", values)).collect()}
    assert got == {0: 72.5, 1: 100.0, 2: None, 3: None, 4: None, 5: 85.0}
    assert [r.guid for r in readings.search_value(records(spark, "temperature", values)).collect()] == ["t2"]
    assert {r.guid for r in readings.above_threshold(records(spark, "temperature", values)).collect()} == {"t2"}


def test_rejects_and_arrays(spark):
    values = [
        "heartbeat", "", "{}", "null", "[]", None, '{"guid": "x"', "<xml/>",
        '[{"guid": "a"}][{"guid": "b"}]', '[{"guid": "a"},{"guid": "b"}]', '  {"guid": "c"}  ',
        '[{"guid": "d"}, 5]',
    ]
    recs = records(spark, "climate", values)
    rejected = {r.offset: r.reason for r in rejected_records(recs).collect()}
    assert rejected == {0: "invalid", 1: "invalid", 3: "invalid", 5: "null", 6: "invalid", 7: "invalid",
                        8: "invalid", 11: "invalid"}
    msgs = {(r.offset, r.msg_index): r.g for r in messages(recs, None, g=F.try_variant_get("msg", "$.guid", "string")).collect()}
    assert msgs == {(2, 0): None, (9, 0): "a", (9, 1): "b", (10, 0): "c", (11, 0): "d"}


def test_copies_of_a_record_count_once(spark):
    v = patient("a", 95.0, 80)
    recs = records(spark, "patients", [v]).unionByName(records(spark, "patients", [v]))
    assert readings.out_of_range(recs).count() == 1
    assert readings.reading_count(recs).first().messages == 1


def test_event_time_parsing(spark):
    df = spark.createDataFrame(
        [("2026-12-07T10:00:00.123456Z",), ("2026-12-07T10:00:00",), ("2026-12-07T24:05:00Z",),
         ("2026-02-30T10:00:00Z",), ("2026-12-07 10:00:00",), (None,), ("2026-12-07T10:00:00.1234567Z",)],
        "t string",
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.ts for r in df.select(parse_event_time(F.col("t")).alias("ts")).collect()]
        epochs = [None if x is None else x for x in df.select(F.unix_micros(parse_event_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    micros = [e[0] for e in epochs]
    base = int((dt.datetime(2026, 12, 7, 10) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert micros == [base + 123456, base, None, None, None, None, None]
    assert got[2] is None


def test_statistics_on_constant_single_and_empty(spark):
    df = spark.createDataFrame(
        [("b1", 70.0, 100.0), ("b1", 70.0, 110.0), ("b1", 70.0, None), ("b2", 60.0, 90.0), ("b3", None, None)],
        "g string, x double, y double",
    )
    got = {r.g: (r.n, r.corr) for r in pair_correlations(df, ["g"], [("x", "y")]).collect()}
    assert got == {"b1": (2, None), "b2": (1, None), "b3": (0, None)}


def test_running_max_of_negative_readings_stays_at_seed(spark):
    values = [json.dumps({"guid": "t", "payload": {"data": {"temperature": v}}}) for v in (-5.0, -1.0)]
    rows = readings.running_max(records(spark, "temperature", values, seconds=3)).orderBy("batch_start").collect()
    assert [(r.batch_peak, r.running_max) for r in rows] == [(-5.0, 0.0), (-1.0, 0.0)]


def test_batch_with_only_null_readings_keeps_zero_count(spark):
    values = [json.dumps({"guid": "t", "payload": {"data": {"temperature": None}}}),
              json.dumps({"guid": "t", "payload": {"data": {"temperature": 10}}})]
    rows = readings.running_totals(records(spark, "temperature", values, seconds=3)).orderBy("batch_start").collect()
    assert [(r.batch_count, r.running_count, r.running_sum, r.running_mean) for r in rows] == [
        (0, 0, None, None), (1, 1, 10.0, 10.0)]


def test_top_k_ties_break_by_position(spark):
    values = [json.dumps({"guid": "d", "payload": {"data": {"temperature": 90}}}) for _ in range(5)]
    rows = readings.top_readings(records(spark, "temperature", values)).orderBy("rank").collect()
    assert [(r.rank, r.offset) for r in rows] == [(1, 0), (2, 1), (3, 2)]


def test_health_alert_text_and_case(spark):
    def check(status, et):
        return json.dumps({"messageId": "m", "deviceId": "h1", "eventTime": et,
                           "payload": {"description": "x", "isHealthy": status}})
    recs = records(spark, "health", [check("false", "2026-12-07T10:00:00Z"), check("False", "x"),
                                      check("false", None), check(False, "y")])
    alerts = sorted(r.alert for r in health.health_alerts(recs).collect())
    assert alerts == [
        "Alexa Alert: The system is currently not healthy  at  time",
        "Alexa Alert: The system is currently not healthy  at 2026-12-07T10:00:00Z time",
    ]


def test_line_extraction(spark):
    recs = records(spark, "power", [
        '  "Power": 9.1,', '"Power" : "10.5"', '"format": "urn:power:Power-kw",', '"Power": ', '"power": 3',
        '"Power":2.5e1}',
    ])
    got = {r.offset: (r.value_text, r.value) for r in lines.extract_metric(recs).collect()}
    assert got == {0: ("9.1", 9.1), 1: ('"10.5"', 10.5), 3: ("", None), 5: ("2.5e1}", None)}
    ranks = {r.offset: (r.numeric_rank, r.lexical_rank) for r in lines.sort_values(recs).collect()}
    assert ranks[0] == (1, 4) and ranks[1] == (2, 2)


def test_route_metrics_prefers_temperature(spark):
    recs = records(spark, "temperature", ['"temperature": 70, "humidity": 40', '"humidity":"55"',
                                          '"format": "urn:temperature"', '"Temperature": 1'])
    got = {r.offset: (r.metric, r.value) for r in lines.route_metrics(recs).collect()}
    assert got == {0: ("temperature", 70.0), 1: ("humidity", 55.0)}


def test_reassembly_layouts(spark):
    pretty = ["[", "{", '  "guid": "p1",', '  "payload": {"data": {"temperature": 1}}', "},", "{",
              '  "guid": "p2"', "}", "]"]
    converter = ["[{", '  "customerID": "c1"', "},{", '  "customerID": "c2"', "},]"]
    compact = ["[", '{"guid": "w1", "timestamp": "2026-12-07T10:00:00"},', '{"guid": "w2"}', "]"]
    one_line = ['[{"guid":"v1"},{"guid":"v2"}]']
    mid_start = ['  "guid": "lost"', "}", "{", '  "guid": "kept"', "}"]
    cut_off = ["{", '  "guid": "cut"']
    recs = (records(spark, "temperature", pretty)
            .unionByName(records(spark, "power", converter))
            .unionByName(records(spark, "weather", compact))
            .unionByName(records(spark, "vehicles", one_line))
            .unionByName(records(spark, "temperature", mid_start, partition=1))
            .unionByName(records(spark, "temperature", cut_off, partition=2)))
    got = {(r.topic, r.partition, r.first_offset, r.msg_index): json.loads(r.message) for r in reassemble(recs).collect()}
    assert got == {
        ("temperature", 0, 1, 0): {"guid": "p1", "payload": {"data": {"temperature": 1}}},
        ("temperature", 0, 5, 0): {"guid": "p2"},
        ("power", 0, 0, 0): {"customerID": "c1"},
        ("power", 0, 2, 0): {"customerID": "c2"},
        ("weather", 0, 1, 0): {"guid": "w1", "timestamp": "2026-12-07T10:00:00"},
        ("weather", 0, 2, 0): {"guid": "w2"},
        ("vehicles", 0, 0, 0): {"guid": "v1"},
        ("vehicles", 0, 0, 1): {"guid": "v2"},
        ("temperature", 1, 2, 0): {"guid": "kept"},
    }


def _meter(spark, rows):
    return spark.createDataFrame(rows, METER_ROW_SCHEMA)


def test_meter_headers_hour_24_and_repeats(spark):
    rows = _meter(spark, [
        ("ROW", "CUSTOMER", "DATE", "HOUR", "RHUM", "TEMP", "KW"),
        ("1", "C1", "12/31/2026", "24", "50", "70", " 1.5"),
        ("1", "C1", "12/31/2026", "24", "50", "70", " 1.5"),
        ("2", "C1 ", "03/04/2026 0:00", "01", "NA", "-", "2.0"),
        ("ROW", "CUSTOMER", "DATE", "HOUR", "RHUM", "TEMP", "KW"),
        ("3", "C2", "13/45/2026", "1", "1", "1", "1"),
        ("4", "C2", "2026-01-01", "1", "1", "1", "1"),
        ("5", None, "1/1/2026", "1", None, None, None),
        ("6", "C1", "12/31/2026", "24", "50", "70", "9.0"),
    ])
    times = [r.event_time for r in meter.meter_event_time(rows).collect()]
    assert times == ["2026-12-31T00:00:00.000000"] * 2 + ["2026-03-04T01:00:00.000000", None, None,
                                                            "2026-01-01T01:00:00.000000", "2026-12-31T00:00:00.000000"]
    feed = meter.meter_feed_messages(rows)
    power = sorted((r.customer_id, r.event_time, r.value) for r in feed.filter("metric = 'Power'").collect())
    assert power == [("C1", "2026-03-04T01:00:00.000000Z", 2.0), ("C1", "2026-12-31T00:00:00.000000Z", 1.5),
                     ("C1", "2026-12-31T00:00:00.000000Z", 9.0)]
    quality = {r.customer_id: (r.rows, r.invalid, r.repeats, r.conflicts) for r in meter.meter_row_quality(rows).collect()}
    assert quality == {"": (3, 1, 0, 0), "C1": (4, 0, 1, 1), "C2": (2, 2, 0, 0)}
    daily = {(r.customer_id, r.day): (r.hours, r.kwh, r.peak_hour) for r in meter.meter_daily_load(rows).collect()}
    assert daily[("C1", dt.date(2026, 12, 31))] == (1, 5.25, 24)


def test_word_split_keeps_empty_words(spark):
    df = spark.createDataFrame([("a  b",), ("",), (" A a",), ("x\ty",)], "value string")
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert got == {"a": 2, "": 3, "b": 1, "A": 1, "x\ty": 1}


def test_exactly_one_json_value(spark):
    # Made up: values after, or closed before, the one that a record should hold.
    message = '{"guid":"d","payload":{"data":{"temperature":1}}}'
    bad = [f"{message},{message}]", f"[{message}],{message}]", f"{message},7] junk", f"{message}{message}"]
    good = [message, f"[{message},{message}]", '{"guid":"d","guid":"e","payload":{"data":{"temperature":1}}}']
    found = readings.project_reading(records(spark, "temperature", [*bad, *good])).orderBy("offset", "msg_index").collect()
    assert [r.offset for r in found] == [4, 5, 5, 6]


def test_only_decimal_text_is_a_number(spark):
    texts = ["41.2D", "72.5f", "0x1p3", "NaN", "Infinity", " 7.5 ", "-1e2", ".5"]
    values = [json.dumps({"guid": "d", "payload": {"data": {"temperature": x}}}) for x in texts]
    found = readings.project_reading(records(spark, "temperature", values)).orderBy("offset").collect()
    assert [r.temperature for r in found] == [None] * 5 + [7.5, -100.0, 0.5]


def test_readings_are_compared_before_they_are_cut(spark):
    rates = [150.5, "1e30", 150, 49.5]
    values = [json.dumps({"guid": "p", "payload": {"data": {"heartrate": x}}}) for x in rates]
    found = readings.out_of_range(records(spark, "patients", values)).orderBy("offset").collect()
    assert [(r.offset, r.heartrate) for r in found] == [(0, 150), (1, None), (3, 49)]
    assert readings.patient_triage(records(spark, "patients", values)).count() == 3
    fuel = [json.dumps({"guid": f"v{i}", "payload": {"data": {"low": x}}}) for i, x in enumerate([1, 1.5, "1e30"])]
    assert [r.vehicle for r in readings.low_fuel_vehicles(records(spark, "vehicles", fuel)).collect()] == ["v0"]
    assert readings.vehicle_fuel_report(records(spark, "vehicles", fuel)).count() == 3


def test_sql_with_braces(spark):
    frame = spark.createDataFrame([("ab12",)], "x string")
    assert sql_over(frame, r"select x from {view} where x rlike '[0-9]{2}'").count() == 1


def test_decoded_values_keep_their_text(spark):
    data = r'{"a": 72.50, "b": -1e2, "c": "7 \"8\" 9.0", "d": null, "e": {"f": [1.0, "{2"]}, "g": true, "h": "{3", "i7": 0}'
    expected = {"a": "72.50", "b": "-1e2", "c": '7 "8" 9.0', "e": '{"f":[1.0,"{2"]}', "g": "true", "h": "{3", "i7": "0"}
    message = '{"guid": "x1", "payload": {"format": 5, "data": ' + data + "}}"
    long = '{"destination": "' + "Gate 12 " * 20_000 + '", "payload": {"data": {"a": 1.10}}}'
    rows = readings.decode_messages(records(spark, "temperature", [message, f"[{long}, {message}]"])).collect()
    got = {(r.offset, r.msg_index): {k: v.replace(" ", "") if k == "e" else v for k, v in r.data.items()} for r in rows}
    assert got == {(0, 0): expected, (1, 0): {"a": "1.10"}, (1, 1): expected}

"""Decoding broker records into messages, rejects and event times."""

import json
from collections import Counter

import model
from helpers import assert_same
from pyspark.sql import functions as F
from sensorlake.plans import sensor_queries as q


def test_rejected_messages_match_json_parser(spark, folder):
    rows = model.load(folder, "sensor_records")
    expected = []
    for r in model.distinct_records(rows):
        status, _ = model.parse_value(r["value"])
        if status != "ok":
            raw = None if r["value"] is None else r["value"].decode("utf-8")
            expected.append({**r, "reason": status, "raw": raw})
    assert_same(q.rejected_messages(spark, folder), expected, ["topic", "partition", "offset", "reason", "raw"])


def test_record_text_keeps_every_row(spark, folder):
    rows = model.load(folder, "sensor_records")
    expected = [{**r, "text": None if r["value"] is None else r["value"].decode()} for r in rows]
    assert_same(q.record_text(spark, folder), expected, ["topic", "partition", "offset", "text"])


def test_parse_event_time(spark, folder):
    msgs = model.messages(model.load(folder, "sensor_records"))
    expected = [
        {**m, "event_time_text": model.event_time_text(m["msg"]),
         "event_time": model.parse_time(model.event_time_text(m["msg"]))}
        for m in msgs
    ]
    assert_same(q.parse_event_time(spark, folder), expected)


def test_decode_messages_fields_and_data_text(spark, folder):
    msgs = model.messages(model.load(folder, "sensor_records"))
    expected = []
    for m in msgs:
        if m["topic"] == "health":
            continue
        msg = m["msg"]
        data = model.get(msg, "payload.data")
        expected.append({
            **m,
            "guid": model.text(msg.get("guid")),
            "destination": model.text(msg.get("destination")),
            "event_time_text": model.event_time_text(msg),
            "format": model.text(model.get(msg, "payload.format")),
            "data": None if not isinstance(data, dict) else {
                k: model.text(v) for k, v in data.items() if v is not None
            },
        })
    df = q.decode_messages(spark, folder)
    cols = ["topic", "partition", "offset", "msg_index", "guid", "destination", "event_time_text", "format"]
    assert_same(df, expected, cols)
    got = {(r.topic, r.partition, r.offset, r.msg_index): r.data for r in df.collect()}
    for m in expected:
        data = got[(m["topic"], m["partition"], m["offset"], m["msg_index"])]
        if m["data"] is None:
            assert data is None
        else:
            assert {k: float(v) if model.num(v) is not None else v for k, v in data.items()} == {
                k: float(v) if model.num(v) is not None else v for k, v in m["data"].items()
            }


def test_encode_messages_round_trip(spark, folder):
    msgs = {
        (m["partition"], m["offset"], m["msg_index"]): m["msg"]
        for m in model.messages(model.load(folder, "sensor_records"), {"temperature"})
    }
    encoded = q.encode_messages(spark, folder).collect()
    assert len(encoded) == len(msgs)
    for r in encoded:
        original = msgs[(r.partition, r.offset, r.msg_index)]
        back = json.loads(r.json)
        assert back.get("guid") == model.text(original.get("guid"))
        assert back.get("destination") == model.text(original.get("destination"))
        assert back.get("eventTime") == model.text(original.get("eventTime"))
        assert model.get(back, "payload.format") == model.text(model.get(original, "payload.format"))
        assert model.reading(back, "temperature") == model.reading(original, "temperature")


def test_schema_report_types_and_occurrences(spark, folder):
    msgs = model.messages(model.load(folder, "sensor_records"))
    kinds = {}
    counts = {}

    def walk(topic, prefix, obj):
        for k, v in obj.items():
            path = k if prefix is None else f"{prefix}.{k}"
            if isinstance(v, dict):
                walk(topic, path, v)
                continue
            counts[(topic, path)] = counts.get((topic, path), 0) + 1
            kind = (
                "null" if v is None else "array" if isinstance(v, list) else "string" if isinstance(v, str)
                else "boolean" if isinstance(v, bool) else "bigint" if isinstance(v, int) else "double"
            )
            kinds.setdefault((topic, path), set()).add(kind)

    for m in msgs:
        walk(m["topic"], None, m["msg"])

    def merged(ks):
        ks = ks - {"null"}
        if not ks:
            return "null"
        if "array" in ks:
            return "array"
        if "string" in ks or ("boolean" in ks and len(ks) > 1):
            return "string"
        if ks == {"boolean"}:
            return "boolean"
        return "double" if "double" in ks else "bigint"

    expected = [
        {"topic": t, "path": p, "type": merged(kinds[(t, p)]), "occurrences": counts[(t, p)]}
        for (t, p) in counts
    ]
    assert_same(q.schema_report(spark, folder), expected)


def test_message_count_matches_model(spark, folder):
    from sensorlake.operators.messages import messages
    from sensorlake.sources.tables import read_table

    got = messages(read_table(spark, folder, "sensor_records")).count()
    assert got == len(model.messages(model.load(folder, "sensor_records")))


def test_json_scan_inferred_reads_every_message(spark, folder):
    df = q.json_scan_inferred(spark, folder)
    messages = model.messages(model.load(folder, "sensor_records"))
    expected = Counter(m["topic"] for m in messages)
    assert {r["topic"]: r["count"] for r in df.groupBy("topic").count().collect()} == expected
    assert df.select("topic", "partition", "offset", "msg_index").distinct().count() == len(messages)
    for topic in expected:
        assert df.filter((F.col("topic") == topic) & F.col("message")[topic].isNotNull()).count() == expected[topic]
    assert "payload" in df.select("message.patients.*").columns


def test_sql_over_messages_runs_user_sql_and_drops_view(spark, folder):
    from sensorlake.operators.sql import message_table, sql_over
    from sensorlake.sources.tables import read_table

    table = message_table(read_table(spark, folder, "sensor_records"))
    result = sql_over(table, "SELECT topic, count(*) AS n FROM {view} GROUP BY topic", view="batch_view")
    assert not spark.catalog.tableExists("batch_view")
    msgs = model.messages(model.load(folder, "sensor_records"))
    expected = [{"topic": t, "n": len(v)} for t, v in model.group(msgs, lambda m: m["topic"]).items()]
    assert_same(result, expected)
    assert q.sql_over_messages(spark, folder).count() == len({m["topic"] for m in msgs})

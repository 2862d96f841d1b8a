"""Meter CSV: scan, unpivot, event time, validation, feeds and daily load."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

import model
from helpers import assert_same
from sensorlake.operators import meter
from sensorlake.plans import meter_queries as q
from sensorlake.sources.tables import read_table

WS = "[\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def _trim(s):
    return None if s is None else re.sub(f"^{WS}+|{WS}+$", "", s)


def _num(s):
    t = _trim(s)
    if t is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def _hour(s):
    t = _trim(s)
    return int(t) if t is not None and re.fullmatch(r"\d{1,9}", t) else None


def _date(s):
    t = _trim(s)
    if t is None:
        return None
    t = _trim(t.split(" ", 1)[0])
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def _rows(folder):
    return [r for r in model.load(folder, "meter_rows") if r["date"] != "DATE"]


def _event(day, hour, suffix=""):
    if day is None or hour is None or not 1 <= hour <= 24:
        return None
    return f"{day.isoformat()}T{hour % 24:02d}:00:00.000000{suffix}"


def test_scan_unpivot_and_event_time(spark, folder):
    rows = _rows(folder)
    scanned = [{**r, "hour": _hour(r["hour"]), "humidity": _num(r["humidity"]),
                "temperature": _num(r["temperature"]), "kw": _num(r["kw"])} for r in rows]
    assert_same(q.meter_csv_scan(spark, folder), scanned)
    long = [{**r, "metric": m, "value": _num(r[c])}
            for r in rows for m, c in (("Power", "kw"), ("Temperature", "temperature"), ("Humidity", "humidity"))]
    assert_same(q.meter_unpivot(spark, folder), long)
    timed = [{**r, "event_time": _event(_date(r["date"]), _hour(r["hour"]))} for r in rows]
    assert_same(q.meter_event_time(spark, folder), timed)


def _valid(r):
    c = _trim(r["customer_id"])
    return bool(c) and _date(r["date"]) is not None and (_hour(r["hour"]) or 0) in range(1, 25)


def test_feed_conversion(spark, folder):
    expected = {}
    for r in _rows(folder):
        if not _valid(r):
            continue
        for metric, cell in (("Power", "kw"), ("Temperature", "temperature"), ("Humidity", "humidity")):
            v = _num(r[cell])
            if v is not None:
                key = (_trim(r["customer_id"]), metric, _event(_date(r["date"]), _hour(r["hour"]), "Z"), v)
                expected[key] = {"customer_id": key[0], "metric": metric, "event_time": key[2], "value": v}
    df = q.meter_feed_conversion(spark, folder)
    assert_same(df, list(expected.values()), ["customer_id", "metric", "event_time", "value"])
    for r in df.limit(200).collect():
        msg = json.loads(r.message)
        assert msg["customerID"] == r.customer_id and msg["eventTime"] == r.event_time
        assert msg["payload"]["data"] == {r.metric: r.value}
        assert msg["smartmeterID"] == meter.SMART_METER_ID


def test_meter_row_quality(spark, folder):
    stats = {}
    all_rows = model.load(folder, "meter_rows")
    for r in all_rows:
        who = "" if r["date"] == "DATE" else (_trim(r["customer_id"]) or "")
        stats.setdefault(who, {"rows": 0, "invalid": 0, "valid": [], "keys": {}})["rows"] += 1
    for r in _rows(folder):
        who = _trim(r["customer_id"]) or ""
        if _valid(r) and _num(r["kw"]) is not None:
            cells = tuple(_trim(r[c]) for c in meter.CELLS)
            stats[who]["valid"].append(cells)
            stats[who]["keys"].setdefault((_date(r["date"]), _hour(r["hour"])), set()).add(_num(r["kw"]))
        else:
            stats[who]["invalid"] += 1
    expected = [
        {"customer_id": who, "rows": s["rows"], "invalid": s["invalid"],
         "repeats": len(s["valid"]) - len(set(s["valid"])),
         "conflicts": sum(len(v) > 1 for v in s["keys"].values())}
        for who, s in stats.items()
    ]
    assert_same(q.meter_row_quality(spark, folder), expected)


def test_meter_daily_load(spark, folder):
    distinct = {}
    for r in _rows(folder):
        if _valid(r) and _num(r["kw"]) is not None:
            distinct[tuple(_trim(r[c]) for c in meter.CELLS)] = r
    hours = {}
    for r in distinct.values():
        key = (_trim(r["customer_id"]), _date(r["date"]), _hour(r["hour"]))
        hours.setdefault(key, []).append(_num(r["kw"]))
    days = {}
    for (c, d, h), kws in hours.items():
        days.setdefault((c, d), []).append((h, sum(kws) / len(kws)))
    expected = []
    for (c, d), hs in days.items():
        peak = min(hs, key=lambda x: (-x[1], x[0]))
        expected.append({"customer_id": c, "day": d, "hours": len(hs), "kwh": sum(k for _, k in hs),
                         "peak_hour": peak[0], "peak_kw": peak[1]})
    assert_same(q.meter_daily_load(spark, folder), expected)


def test_feed_written_per_customer_and_metric_reads_back(spark, folder, tmp_path):
    from sensorlake.operators.feeds import read_feed, write_feed

    rows = read_table(spark, folder, "meter_rows")
    messages = meter.meter_feed_messages(rows)
    out = str(tmp_path / "feeds")
    write_feed(messages, out)
    back = read_feed(spark, out)
    assert_same(back, [r.asDict() for r in messages.collect()], ["customer_id", "metric", "event_time", "value"])
    invalid = meter.invalid_meter_rows(rows).count()
    assert invalid == sum(1 for r in _rows(folder) if not _valid(r))


def test_feed_has_one_file_per_folder_and_replaces_only_given_partitions(spark, tmp_path):
    from sensorlake.operators.feeds import read_feed, write_feed

    def write(*rows):
        write_feed(spark.createDataFrame([('{"made up": %d}' % n, c, m) for n, c, m in rows], "message string, customer_id string, metric string"), str(tmp_path / "feed"))
        return {(r.message, r.customer_id, r.metric) for r in read_feed(spark, str(tmp_path / "feed")).collect()}

    write((1, "a", "Power"), (2, "a", "Humidity"), (3, "b", "Power"))
    files = [p for p in (tmp_path / "feed").rglob("*") if p.is_file() and "_SUCCESS" not in p.name]
    assert sorted(str(p.parent.relative_to(tmp_path / "feed")) for p in files) == [
        "customer_id=a/metric=Humidity", "customer_id=a/metric=Power", "customer_id=b/metric=Power"
    ]
    assert write((4, "a", "Power"), (5, "c", "Power")) == {
        ('{"made up": 4}', "a", "Power"), ('{"made up": 2}', "a", "Humidity"), ('{"made up": 3}', "b", "Power"), ('{"made up": 5}', "c", "Power")
    }


def test_trims_every_white_space_character(spark):
    from sensorlake.functions.text import WHITE_SPACE, trim_white_space

    text = spark.range(1, 0x3100).select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    around = F.concat("c", "c", F.lit("a"), "c", F.lit("b"), "c")
    expected = F.regexp_replace(around, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    assert text.filter(trim_white_space(around) != expected).count() == 0
    assert text.filter(trim_white_space(F.col("c")) == "").count() == 25


def test_convert_meter_csv_writes_feed_and_rejects(spark, folder, tmp_path):
    from sensorlake.operators.feeds import convert_meter_csv, read_feed

    rows = read_table(spark, folder, "meter_rows")
    convert_meter_csv(rows, str(tmp_path / "feed"), str(tmp_path / "invalid"))
    assert read_feed(spark, str(tmp_path / "feed")).count() == meter.meter_feed_messages(rows).count()
    assert spark.read.parquet(str(tmp_path / "invalid")).count() == sum(1 for r in _rows(folder) if not _valid(r))

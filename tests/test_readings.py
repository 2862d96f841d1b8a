"""Projections, filters, rankings and statistics over sensor readings."""

import math

import model
from helpers import assert_same
from sensorlake.plans import sensor_queries as q


def _msgs(folder, topics):
    return model.messages(model.load(folder, "sensor_records"), topics)


def test_project_and_filters(spark, folder):
    temps = [
        {**m, "guid": model.text(m["msg"].get("guid")), "temperature": model.reading(m["msg"], "temperature")}
        for m in _msgs(folder, {"temperature"})
    ]
    assert_same(q.project_reading(spark, folder), temps, ["partition", "offset", "msg_index", "temperature"])
    assert_same(q.search_value(spark, folder), [t for t in temps if t["temperature"] == 100.0])
    assert_same(
        q.above_threshold(spark, folder),
        [t for t in temps if t["temperature"] is not None and t["temperature"] > 85],
    )


def test_flatten_readings(spark, folder):
    rows = [
        {**m, "humidity": model.reading(m["msg"], "humidity"), "temperature": model.reading(m["msg"], "temperature")}
        for m in _msgs(folder, {"climate"})
    ]
    assert_same(q.flatten_readings(spark, folder), rows)


def _flagged(bt, hr):
    return (bt is not None and (bt < 97 or bt > 99)) or (hr is not None and (hr < 50 or hr > 150))


def _patients(folder):
    out = []
    for m in _msgs(folder, {"patients"}):
        msg = m["msg"]
        hr = model.reading(msg, "heartrate")
        out.append({
            **m,
            "guid": model.text(msg.get("guid")),
            "bodytemperature": model.reading(msg, "bodytemperature"),
            "heartrate": None if hr is None else int(hr),
            "longitude": model.reading(msg, "longitude"),
            "latitude": model.reading(msg, "latitude"),
            "event_time": model.text(msg.get("eventTime")),
            "batch_start": model.batch(m["timestamp"]),
        })
    return out


def test_out_of_range(spark, folder):
    flagged = [p for p in _patients(folder) if _flagged(p["bodytemperature"], p["heartrate"])]
    assert_same(q.out_of_range(spark, folder), flagged)


def _rank(rows, group_key, sort_key, k=None):
    out = []
    for _, members in model.group(rows, group_key).items():
        for i, r in enumerate(sorted(members, key=sort_key), start=1):
            if k is None or i <= k:
                out.append({**r, "rank": i})
    return out


def _desc_nulls_last(v):
    return (v is None, -(v or 0))


def test_patient_triage(spark, folder):
    flagged = [p for p in _patients(folder) if _flagged(p["bodytemperature"], p["heartrate"])]
    ranked = _rank(
        flagged,
        lambda p: p["batch_start"],
        lambda p: (_desc_nulls_last(p["heartrate"]), _desc_nulls_last(p["bodytemperature"]),
                   p["partition"], p["offset"], p["msg_index"]),
        100,
    )
    assert_same(q.patient_triage(spark, folder), ranked)


def test_climate_ranking(spark, folder):
    rows = [
        {**m, "temperature": model.reading(m["msg"], "temperature"),
         "humidity": model.reading(m["msg"], "humidity"), "batch_start": model.batch(m["timestamp"])}
        for m in _msgs(folder, {"climate"})
    ]
    rows = [r for r in rows if r["temperature"] is not None]
    ranked = _rank(rows, lambda r: r["batch_start"],
                   lambda r: (-r["temperature"], r["partition"], r["offset"], r["msg_index"]), 100)
    assert_same(q.climate_ranking(spark, folder), ranked)


def test_sort_readings_ranks_everything(spark, folder):
    rows = [
        {**m, **{n: model.reading(m["msg"], n) for n in ("temperature", "humidity", "pressure")}}
        for m in _msgs(folder, {"stations"})
    ]
    ranked = _rank(rows, lambda r: 0,
                   lambda r: (_desc_nulls_last(r["temperature"]), r["partition"], r["offset"], r["msg_index"]))
    assert_same(q.sort_readings(spark, folder), ranked)


def test_top_readings(spark, folder):
    rows = [
        {**m, "device": model.text(m["msg"].get("guid")), "temperature": model.reading(m["msg"], "temperature")}
        for m in _msgs(folder, {"temperature"})
    ]
    rows = [r for r in rows if r["device"] is not None and r["temperature"] is not None]
    ranked = _rank(rows, lambda r: r["device"],
                   lambda r: (-r["temperature"], r["partition"], r["offset"], r["msg_index"]), 3)
    assert_same(q.top_readings(spark, folder), ranked)


def _temperature_batches(folder):
    per = {}
    for m in _msgs(folder, {"temperature"}):
        b = model.batch(m["timestamp"])
        per.setdefault(b, []).append(model.reading(m["msg"], "temperature"))
    return dict(sorted(per.items()))


def test_batch_peak_and_running(spark, folder):
    batches = _temperature_batches(folder)
    peaks = [
        {"batch_start": b, "peak": max(v for v in vs if v is not None),
         "readings": sum(v is not None for v in vs)}
        for b, vs in batches.items() if any(v is not None for v in vs)
    ]
    assert_same(q.batch_peak(spark, folder), peaks)

    running, count, total, best = [], 0, None, 0.0
    for b, vs in batches.items():
        vals = [v for v in vs if v is not None]
        count += len(vals)
        if vals:
            total = (total or 0.0) + sum(vals)
            best = max(best, max(vals))
        running.append({
            "batch_start": b, "batch_count": len(vals), "batch_sum": sum(vals) if vals else None,
            "running_count": count, "running_sum": total if count else None,
            "running_mean": total / count if count else None,
            "batch_peak": max(vals) if vals else None, "running_max": best,
        })
    assert_same(q.running_totals(spark, folder), running)
    assert_same(q.running_max(spark, folder), running)


def test_reading_count(spark, folder):
    counts = {}
    for m in _msgs(folder, None):
        k = (m["topic"], model.batch(m["timestamp"]))
        counts[k] = counts.get(k, 0) + 1
    expected = [{"topic": t, "batch_start": b, "messages": n} for (t, b), n in counts.items()]
    assert_same(q.reading_count(spark, folder), expected)


def _all_readings(folder):
    out = []
    for m in _msgs(folder, None):
        if m["topic"] == "health":
            continue
        for k, v in model.numeric_fields(model.get(m["msg"], "payload.data")).items():
            out.append({**m, "reading": k, "value": v})
    return out


def test_describe_readings(spark, folder):
    expected = []
    for (t, r), rows in model.group(_all_readings(folder), lambda x: (x["topic"], x["reading"])).items():
        vs = [x["value"] for x in rows]
        expected.append({"topic": t, "reading": r, "n": len(vs), "mean": model.mean(vs),
                         "stddev": model.stddev(vs), "min": min(vs), "max": max(vs)})
    got = [tuple(r) for r in q.describe_readings(spark, folder).collect()]
    want = {(e["topic"], e["reading"]): e for e in expected}
    assert len(got) == len(want)
    for row in got:
        e = want[(row[0], row[1])]
        assert row[2] == e["n"]
        assert math.isclose(row[3], e["mean"], rel_tol=1e-9)
        assert (row[4] is None) == (e["stddev"] is None)
        if row[4] is not None:
            assert math.isclose(row[4], e["stddev"], rel_tol=1e-6)
        assert (row[5], row[6]) == (e["min"], e["max"])


def test_reading_outliers(spark, folder):
    readings = _all_readings(folder)
    expected = []
    for _, rows in model.group(readings, lambda x: (x["topic"], x["reading"])).items():
        vs = [x["value"] for x in rows]
        m, s = model.mean(vs), model.stddev(vs)
        if not s:
            continue
        for x in rows:
            z = (x["value"] - m) / s
            if abs(z) > 3:
                expected.append({**x, "z": z})
    cols = ["topic", "reading", "partition", "offset", "msg_index", "value"]
    assert_same(q.reading_outliers(spark, folder), expected, cols)


def test_approx_reading_quantiles_within_rank_error(spark, folder):
    values = model.group(_all_readings(folder), lambda x: (x["topic"], x["reading"]))
    for row in q.approx_reading_quantiles(spark, folder).collect():
        vs = sorted(x["value"] for x in values[(row.topic, row.reading)])
        n = len(vs)
        assert row.n == n
        for qv, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def _vitals(folder):
    return [
        {**m, "batch_start": model.batch(m["timestamp"]), "device": model.text(m["msg"].get("guid")),
         **{n: model.reading(m["msg"], n) for n in ("heartRate", "bpSystolic", "bpDiastolic")}}
        for m in _msgs(folder, {"vitals"})
    ]


def test_vitals_summary_and_correlations(spark, folder):
    vit = _vitals(folder)
    summary, corr = [], []
    for b, rows in model.group(vit, lambda r: r["batch_start"]).items():
        for name in ("heartRate", "bpSystolic", "bpDiastolic"):
            vs = [r[name] for r in rows if r[name] is not None]
            summary.append({"batch_start": b, "reading": name, "n": len(vs), "mean": model.mean(vs),
                            "min": min(vs) if vs else None, "max": max(vs) if vs else None})
        for a, c in (("heartRate", "heartRate"), ("heartRate", "bpSystolic"),
                     ("heartRate", "bpDiastolic"), ("bpSystolic", "bpDiastolic")):
            n, r = model.pearson([(x[a], x[c]) for x in rows])
            corr.append({"batch_start": b, "pair": f"{a}~{c}", "n": n, "corr": r})
    assert_same(q.vitals_summary(spark, folder), summary, ["batch_start", "reading", "n", "mean", "min", "max"])
    got = {(r.batch_start, r.pair): (r.n, r.corr) for r in q.correlate_readings(spark, folder).collect()}
    assert len(got) == len(corr)
    for e in corr:
        n, r = got[(e["batch_start"], e["pair"])]
        assert n == e["n"]
        assert (r is None) == (e["corr"] is None)
        if r is not None:
            assert math.isclose(r, e["corr"], abs_tol=1e-9)


def test_device_vital_correlations(spark, folder):
    vit = [v for v in _vitals(folder) if v["device"] is not None]
    expected = {}
    for d, rows in model.group(vit, lambda r: r["device"]).items():
        for a, c in (("heartRate", "bpSystolic"), ("heartRate", "bpDiastolic"), ("bpSystolic", "bpDiastolic")):
            expected[(d, f"{a}~{c}")] = model.pearson([(x[a], x[c]) for x in rows])
    got = {(r.device, r.pair): (r.n, r.corr) for r in q.device_vital_correlations(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, (n, r) in expected.items():
        assert got[k][0] == n
        assert (got[k][1] is None) == (r is None)
        if r is not None:
            assert math.isclose(got[k][1], r, abs_tol=1e-9)


def _vehicles(folder):
    out = []
    for m in _msgs(folder, {"vehicles"}):
        msg = m["msg"]
        low = model.reading(msg, "low")
        out.append({
            **m, "batch_start": model.batch(m["timestamp"]), "guid": model.text(msg.get("guid")),
            "low": None if low is None else int(low), "range": model.reading(msg, "range"),
            "humidity": model.reading(msg, "humidity"), "temperature": model.reading(msg, "temperature"),
            "longitude": model.reading(msg, "longitude"),
            "latitude": model.text(model.get(msg, "payload.data.latitude")),
            "event_time_text": model.event_time_text(msg),
        })
    return out


def test_vehicle_fuel_report_puts_low_fuel_first(spark, folder):
    vehicles = _vehicles(folder)
    df = q.vehicle_fuel_report(spark, folder)
    cols = ["batch_start", "partition", "offset", "msg_index", "guid", "low", "range", "humidity",
            "temperature", "longitude", "latitude"]
    assert_same(df, vehicles, cols)
    for b, rows in model.group(df.collect(), lambda r: r.batch_start).items():
        positions = sorted(r.position for r in rows)
        assert positions == list(range(1, len(rows) + 1))
        low = [r.position for r in rows if r.low == 1]
        other = [r.position for r in rows if r.low != 1]
        assert not low or not other or max(low) < min(other)


def test_low_fuel_vehicles(spark, folder):
    vehicles = [v for v in _vehicles(folder) if v["guid"] is not None]
    expected = []
    for g, rows in model.group(vehicles, lambda r: r["guid"]).items():
        def key(r):
            et = model.parse_time(r["event_time_text"])
            return (et is not None, et or r["timestamp"], r["timestamp"], r["offset"], r["msg_index"])
        latest = max(rows, key=key)
        if latest["low"] == 1:
            expected.append({**latest, "vehicle": g})
    assert_same(q.low_fuel_vehicles(spark, folder), expected,
                ["vehicle", "event_time_text", "range", "longitude", "latitude"])

"""Load series, forecasts and patient contacts against plain-Python statements of them."""

import datetime as dt
import itertools
import json
import math
import random
from collections import defaultdict

import model
from helpers import assert_same
from sensorlake.operators import contacts
from sensorlake.plans import meter_queries, sensor_queries


def hours_read(folder):
    """Mean of the different readings of each customer's hours since the year 1."""
    found = defaultdict(lambda: defaultdict(set))
    for r in model.load(folder, "meter_rows"):
        customer, date, hour, kw = ((r[x] or "").strip() for x in ("customer_id", "date", "hour", "kw"))
        try:
            month, day, year = map(int, model.re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", date.split(" ")[0]).groups())
            place = dt.date(year, month, day).toordinal() * 24 + int(hour) - 1
        except (ValueError, AttributeError):
            continue
        if customer and 1 <= int(hour) <= 24 and model.num(kw) is not None:
            found[customer][place].add(model.num(kw))
    return {customer: {place: sum(x) / len(x) for place, x in own.items()} for customer, own in found.items()}


def hour_row(customer, place, **values):
    return {"customer_id": customer, "day": dt.date.fromordinal(place // 24), "hour": place % 24 + 1, **values}


def test_load_series_fills_short_gaps(spark, folder):
    expected = []
    for customer, own in hours_read(folder).items():
        expected += [hour_row(customer, place, kw=kw, estimated=False) for place, kw in own.items()]
        for a, b in itertools.pairwise(sorted(own)):
            if b - a <= 25:
                expected += [hour_row(customer, x, kw=own[a] + (own[b] - own[a]) * (x - a) / (b - a), estimated=True) for x in range(a + 1, b)]
    assert any(r["estimated"] for r in expected)
    assert_same(meter_queries.meter_load_series(spark, folder), expected)


def test_load_forecast_looks_only_back_and_beats_repetition(spark, folder):
    found = {(r.customer_id, r.day.toordinal() * 24 + r.hour - 1): r for r in meter_queries.meter_load_forecast(spark, folder).collect()}
    error = repeated = known = 0
    for customer, own in hours_read(folder).items():
        last = max(own) // 24
        for place in range(last * 24, last * 24 + 48):
            row = found.pop((customer, place))
            earlier = {x: kw for x, kw in own.items() if x // 24 < place // 24}
            assert (row.kw is None) == (place not in own) and (row.forecast is None) == (not earlier)
            same = [x for x in earlier if x % 24 == place % 24]
            weights = [math.exp((x // 24 - place // 24) / 7) for x in same or earlier]
            if earlier:
                assert math.isclose(row.forecast, sum(w * earlier[x] for w, x in zip(weights, same or earlier)) / sum(weights))
            if same and row.kw is not None:
                known, error, repeated = known + 1, error + abs(row.forecast - row.kw), repeated + abs(own[max(same)] - row.kw)
    assert not found and known and error < 0.9 * repeated


def contacts_between(seen):
    pairs, by_time = defaultdict(list), sorted(seen, key=lambda x: x[1])
    for i, a in enumerate(by_time):
        for b in itertools.takewhile(lambda x: x[1] - a[1] <= dt.timedelta(minutes=15), by_time[i + 1 :]):
            metres = 111_300 * math.hypot(a[2] - b[2], a[3] - b[3])
            if a[0] != b[0] and metres <= 200:
                pairs[tuple(sorted((a[0], b[0])))].append((a[1], b[1], metres))
    return [
        {"patient_a": a, "patient_b": b, "contacts": len(x), "first_time": min(y[0] for y in x), "last_time": max(y[1] for y in x), "min_metres": min(y[2] for y in x)}
        for (a, b), x in pairs.items()
    ]


def test_patient_contacts_equal_brute_force(spark, folder):
    seen = set()
    for r in model.messages(model.load(folder, "sensor_records"), ["patients"]):
        row = model.text(r["msg"].get("guid")), model.parse_time(model.event_time_text(r["msg"])), model.reading(r["msg"], "latitude"), model.reading(r["msg"], "longitude")
        if None not in row:
            seen.add(row)
    assert_same(sensor_queries.patient_contacts(spark, folder), contacts_between(seen))


def test_patient_contacts_across_cells_and_at_equal_times(spark):
    """Made-up messages, close together, sent twice, or with coordinates that no place on earth has."""
    rng, start = random.Random(5), dt.datetime(2024, 5, 1, 23, 30)
    seen = {(f"p{rng.randrange(9)}", start + dt.timedelta(minutes=rng.randrange(60)), 51.5 + rng.uniform(-0.004, 0.004), rng.uniform(-0.004, 0.004)) for _ in range(400)}
    seen |= {(patient, start, at, -at) for patient in ("p1", "p2", "p3") for at in (0.0, 1e13, -1e300)}
    texts = [json.dumps({"guid": p, "eventTime": f"{t:%Y-%m-%dT%H:%M:%S}", "payload": {"data": {"latitude": y, "longitude": x}}}) for p, t, y, x in seen]
    texts += [*texts[:50], '{"guid": "p1"}', "[]"]
    rows = [(None, text.encode(), "patients", 0, i, start, 0) for i, text in enumerate(texts)]
    records = spark.createDataFrame([*rows, *rows[:9]], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    assert_same(contacts.patient_contacts(records), contacts_between(seen))


def test_patient_contacts_decode_messages_once(spark, folder):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the adaptive plan shows reuse only after it has run
    try:
        plan = sensor_queries.patient_contacts(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan

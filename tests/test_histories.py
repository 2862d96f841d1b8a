"""Histories of devices, customers and the text feed, against plain-Python statements of them."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import model
from helpers import assert_same
from sensorlake.operators import runs
from sensorlake.operators.reassembly import reassemble
from sensorlake.plans import line_queries, sensor_queries
from sensorlake.sources.tables import RECORD_SCHEMA, read_table


def alert_of(topic, m):
    value = {x: model.reading(m, x) for x in ("low", "temperature", "bodytemperature", "heartrate")}
    body, heart = value["bodytemperature"], value["heartrate"]
    if topic == "vehicles":
        return None if value["low"] is None else value["low"] == 1
    if topic == "temperature":
        return None if value["temperature"] is None else value["temperature"] > 85
    if topic == "patients":
        out = [x is not None and not low <= x <= high for x, low, high in ((body, 97, 99), (heart, 50, 150))]
        return None if body is None and heart is None else any(out)
    status = model.get(m, "payload.isHealthy")
    return None if status is None else status == "false"


@pytest.mark.parametrize("seconds", [1, 60, 10**7])
def test_state_changes_do_not_depend_on_how_a_history_is_cut(spark, folder, seconds):
    histories = defaultdict(list)
    for r in model.messages(model.load(folder, "sensor_records"), ["vehicles", "temperature", "patients", "health"]):
        device, time, alert = model.device(r["topic"], r["msg"]), model.parse_time(model.event_time_text(r["msg"])), alert_of(r["topic"], r["msg"])
        if None not in (device, time, alert):
            histories[r["topic"], device].append((time, r["timestamp"], r["partition"], r["offset"], r["msg_index"], alert))
    expected = []
    for (topic, device), rows in histories.items():
        for n, (alert, own) in enumerate(itertools.groupby(sorted(rows), lambda x: x[-1]), 1):
            own = list(own)
            expected.append({"topic": topic, "device_id": device, "run": n, "state": "on" if alert else "off", "start_time": own[0][0], "end_time": own[-1][0], "messages": len(own)})
    assert_same(runs.device_state_changes(read_table(spark, folder, "sensor_records"), seconds), expected)


def test_vital_sign_trends(spark, folder):
    days = defaultdict(lambda: defaultdict(list))
    for r in model.messages(model.load(folder, "sensor_records"), ["vitals"]):
        device, time = model.text(r["msg"].get("guid")), model.parse_time(model.event_time_text(r["msg"]))
        for name in ("heartRate", "bpSystolic", "bpDiastolic"):
            if None not in (device, time, value := model.reading(r["msg"], name)):
                days[device, name][time.date()].append(value)
    expected = []
    for (device, name), own in days.items():
        x, y = [d.toordinal() for d in sorted(own)], [sum(own[d]) / len(own[d]) for d in sorted(own)]
        slope = None if len(x) < 2 else float(np.polyfit(np.array(x) - x[0], y, 1)[0])
        expected.append({"device_id": device, "reading": name, "n": sum(map(len, own.values())), "days": len(x), "first_day": min(own), "last_day": max(own), "slope": 0.0 if slope is not None and abs(slope) < 1e-9 else slope})
    assert_same(sensor_queries.vital_sign_trends(spark, folder), expected)


def test_meter_feeds_are_joined_by_hour(spark, folder):
    feeds = {"power": ("Power", 0), "temperature_f": ("Temperature", 1), "humidity_pct": ("Humidity", 2)}
    hours = defaultdict(lambda: [(), (), ()])
    for r in reassemble(read_table(spark, folder, "line_records")).where("topic like '%p%'").collect():
        if r.topic in feeds:
            metric, place = feeds[r.topic]
            message = model.json.loads(r.message)
            time, value = model.parse_time(message.get("eventTime")), model.reading(message, metric)
            if None not in (message.get("customerID"), time, value):
                own = hours[message["customerID"], time.replace(minute=0, second=0, microsecond=0)]
                own[place] = max(own[place], (r.first_time, r.partition, r.first_offset, r.msg_index, value))
    expected = [
        {"customer_id": customer, "hour_start": hour, **{name: x[-1] if x else None for name, x in zip(("kw", "temperature", "humidity"), own)}}
        for (customer, hour), own in hours.items()
    ]
    assert expected
    assert_same(line_queries.rejoin_meter_feeds(spark, folder), expected)


def cheapest(reports, wear):
    """The states of the most probable course, by trying every one."""
    def cost(states):
        total, before = 0.0, False
        for state, bad in zip(states, reports):
            change = (wear.repaired if not state else 1 - wear.repaired) if before else (wear.fails if state else 1 - wear.fails)
            total -= math.log(change) + math.log(1 - wear.wrong if state == bad else wear.wrong)
            before = state
        return total
    return min(itertools.product([False, True], repeat=len(reports)), key=cost)


def test_failure_episodes_equal_the_best_of_all_courses(spark):
    chosen, rows, expected, start = random.Random(4), [], [], dt.datetime(2026, 12, 7)
    for device in range(40):
        reports = [chosen.random() < (0.85 if (i // 4 + device) % 3 == 0 else 0.08) for i in range(11)]
        times = sorted(chosen.sample(range(400), 11))
        for time, bad in zip(times, reports):
            text = f'{{"deviceId": "D{device}", "eventTime": "{(start + dt.timedelta(minutes=30 * time)).isoformat()}", "payload": {{"isHealthy": "{str(not bad).lower()}"}}}}'
            rows.append((None, text.encode(), "status", 0, len(rows), start, 1))
        states, since = cheapest(reports, runs.Wear()), times[0]
        for failed, own in itertools.groupby(range(11), lambda i: states[i]):
            own = list(own)
            if failed:
                end = times[own[-1] + 1] if own[-1] < 10 else None
                expected.append((f"D{device}", len(own), (times[own[0]] - since) / 2, None if end is None else (end - times[own[0]]) / 2))
            else:
                since = times[own[0]]
    records = spark.createDataFrame([*rows, *rows[:5]], RECORD_SCHEMA)
    for seconds in (1800, 36_000, 10**8):
        found = runs.failure_episodes(records, bucket_seconds=seconds).orderBy("device_id", "episode").collect()
        assert [(r.device_id, r.checks, r.hours_to_failure, r.hours_to_repair) for r in found] == sorted(expected, key=lambda x: x[0])
    assert Counter(r.episode for r in found)[1] == len({x[0] for x in expected})


def test_failure_episodes_of_the_stored_history(spark, folder):
    found = sensor_queries.device_failure_episodes(spark, folder).collect()
    assert found and all(r.checks > 0 and r.hours_to_failure >= 0 and (r.hours_to_repair is None) == (r.repaired_at is None) for r in found)

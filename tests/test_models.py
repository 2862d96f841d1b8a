"""Learned views: clusters match a brute-force assignment; the risk model is scored on held-out checks."""

import math

import model
from sensorlake.plans import sensor_queries as q


def test_clusters_assign_every_position_to_its_nearest_centre(spark, folder):
    rows = q.patient_location_clusters(spark, folder).collect()
    centres = {r.cluster: (r.centre_latitude, r.centre_longitude) for r in rows}
    counts = {c: 0 for c in centres}
    flagged = {c: 0 for c in centres}
    for m in model.messages(model.load(folder, "sensor_records"), {"patients"}):
        lat, lon = model.reading(m["msg"], "latitude"), model.reading(m["msg"], "longitude")
        if lat is None or lon is None:
            continue
        nearest = min(centres, key=lambda c: math.dist((lat, lon), centres[c]))
        counts[nearest] += 1
        bt, hr = model.reading(m["msg"], "bodytemperature"), model.reading(m["msg"], "heartrate")
        flagged[nearest] += (bt is not None and (bt < 97 or bt > 99)) or (hr is not None and (hr < 50 or hr > 150))
    assert {r.cluster: r.messages for r in rows} == {c: n for c, n in counts.items() if n}
    assert {r.cluster: r.flagged for r in rows} == {c: n for c, n in flagged.items() if counts[c]}


def test_risk_model_is_scored_on_held_out_checks(spark, folder):
    rows = q.health_risk_model(spark, folder).collect()
    assert rows
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    assert math.isclose(rows[0].held_out_accuracy, accuracy)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert accuracy >= rows[0].majority_accuracy - 0.1

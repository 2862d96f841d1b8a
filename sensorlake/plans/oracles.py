"""DuckDB SQL that states the result of some queries, used to test them.

Each constant is a complete query over the stored tables registered as
views under their names (``sensor_records``, ``line_records``,
``meter_rows``, ``socket_lines``). ``MESSAGES`` is the shared statement of
what a message is: each distinct record whose value is exactly one JSON
object gives one message, an array one per object in it, anything else
none.
"""

from __future__ import annotations

MESSAGES = """
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
        topic, "partition", "offset", "timestamp" AS ts, key, value, decode(value) AS txt
    FROM sensor_records
),
valid AS (
    SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt::JSON) END AS jt
    FROM rec WHERE value IS NOT NULL
),
arrays AS (
    SELECT topic, "partition", "offset", ts, json_extract(txt, '$[*]') AS els
    FROM valid WHERE jt = 'ARRAY'
),
msgs AS (
    SELECT topic, "partition", "offset", ts, 0 AS msg_index, txt::JSON AS msg
    FROM valid WHERE jt = 'OBJECT'
    UNION ALL
    SELECT topic, "partition", "offset", ts, msg_index, els[msg_index + 1] AS msg
    FROM (
        SELECT *, unnest(range(len(els))) AS msg_index FROM arrays
    )
    WHERE json_type(els[msg_index + 1]) = 'OBJECT'
),
m AS (
    SELECT *,
        to_timestamp(floor(epoch_us(ts) / 2000000) * 2) AS batch_start,
        CASE WHEN topic = 'health' THEN json_extract_string(msg, '$.deviceId')
             ELSE json_extract_string(msg, '$.guid') END AS device_id,
        TRY_CAST(json_extract_string(msg, '$.payload.data.temperature') AS DOUBLE) AS temperature
    FROM msgs
)
"""

READING_COUNT = MESSAGES + """
SELECT topic, batch_start, count(*) AS messages FROM m GROUP BY topic, batch_start
"""

BATCH_PEAK = MESSAGES + """
SELECT batch_start, max(temperature) AS peak, count(temperature) AS readings
FROM m WHERE topic = 'temperature' GROUP BY batch_start HAVING count(temperature) > 0
"""

PROJECT_READING = MESSAGES + """
SELECT "partition", "offset", msg_index, temperature FROM m WHERE topic = 'temperature'
"""

SEARCH_VALUE = MESSAGES + """
SELECT "partition", "offset", msg_index, json_extract_string(msg, '$.guid') AS guid, temperature
FROM m WHERE topic = 'temperature' AND temperature = 100.0
"""

ABOVE_THRESHOLD = MESSAGES + """
SELECT "partition", "offset", msg_index, json_extract_string(msg, '$.guid') AS guid, temperature
FROM m WHERE topic = 'temperature' AND temperature > 85
"""

PATIENTS = MESSAGES + """
, p AS (
    SELECT *,
        json_extract_string(msg, '$.guid') AS guid,
        TRY_CAST(json_extract_string(msg, '$.payload.data.bodytemperature') AS DOUBLE) AS bodytemperature,
        CAST(TRY_CAST(json_extract_string(msg, '$.payload.data.heartrate') AS DOUBLE) AS BIGINT) AS heartrate
    FROM m WHERE topic = 'patients'
),
flagged AS (
    SELECT * FROM p
    WHERE coalesce(bodytemperature < 97 OR bodytemperature > 99, false)
       OR coalesce(heartrate < 50 OR heartrate > 150, false)
)
"""

OUT_OF_RANGE = PATIENTS + """
SELECT "partition", "offset", msg_index, guid, bodytemperature, heartrate FROM flagged
"""

PATIENT_TRIAGE = PATIENTS + """
SELECT batch_start, CAST(rank AS INTEGER) AS rank, guid, event_time, heartrate, bodytemperature, longitude, latitude
FROM (
    SELECT batch_start, guid,
        json_extract_string(msg, '$.eventTime') AS event_time,
        heartrate, bodytemperature,
        TRY_CAST(json_extract_string(msg, '$.payload.data.longitude') AS DOUBLE) AS longitude,
        TRY_CAST(json_extract_string(msg, '$.payload.data.latitude') AS DOUBLE) AS latitude,
        row_number() OVER (PARTITION BY batch_start
            ORDER BY heartrate DESC NULLS LAST, bodytemperature DESC NULLS LAST,
                     "partition", "offset", msg_index) AS rank
    FROM flagged
) WHERE rank <= 100
"""

CLIMATE_RANKING = MESSAGES + """
SELECT batch_start, CAST(rank AS INTEGER) AS rank, temperature, humidity, "partition", "offset", msg_index
FROM (
    SELECT batch_start, temperature,
        TRY_CAST(json_extract_string(msg, '$.payload.data.humidity') AS DOUBLE) AS humidity,
        "partition", "offset", msg_index,
        row_number() OVER (PARTITION BY batch_start
            ORDER BY temperature DESC, "partition", "offset", msg_index) AS rank
    FROM m WHERE topic = 'climate' AND temperature IS NOT NULL
) WHERE rank <= 100
"""

TOP_READINGS = MESSAGES + """
SELECT device, CAST(rank AS INTEGER) AS rank, temperature, "partition", "offset", msg_index
FROM (
    SELECT json_extract_string(msg, '$.guid') AS device, temperature, "partition", "offset", msg_index,
        row_number() OVER (PARTITION BY json_extract_string(msg, '$.guid')
            ORDER BY temperature DESC, "partition", "offset", msg_index) AS rank
    FROM m
    WHERE topic = 'temperature' AND temperature IS NOT NULL
      AND json_extract_string(msg, '$.guid') IS NOT NULL
) WHERE rank <= 3
"""

SORT_READINGS = MESSAGES + """
SELECT row_number() OVER (ORDER BY temperature DESC NULLS LAST, "partition", "offset", msg_index) AS rank,
    "partition", "offset", msg_index, temperature,
    TRY_CAST(json_extract_string(msg, '$.payload.data.humidity') AS DOUBLE) AS humidity,
    TRY_CAST(json_extract_string(msg, '$.payload.data.pressure') AS DOUBLE) AS pressure
FROM m WHERE topic = 'stations'
"""

HEALTH = MESSAGES + """
, h AS (
    SELECT *,
        json_extract_string(msg, '$.messageId') AS message_id,
        json_extract_string(msg, '$.eventTime') AS event_time,
        json_extract_string(msg, '$.payload.isHealthy') AS status
    FROM m WHERE topic = 'health'
)
"""

HEALTH_ALERTS = HEALTH + """
SELECT "partition", "offset", msg_index, device_id, message_id, event_time,
    'Alexa Alert: The system is currently not healthy  at ' || coalesce(event_time, '') || ' time' AS alert
FROM h WHERE status = 'false'
"""

TOP_DEVICES = MESSAGES + """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, device_id) AS INTEGER) AS rank, device_id, messages
FROM (SELECT device_id, count(*) AS messages FROM m WHERE device_id IS NOT NULL GROUP BY device_id)
ORDER BY messages DESC, device_id LIMIT 10
"""

RUNNING = MESSAGES + """
, b AS (
    SELECT batch_start, count(temperature) AS batch_count, sum(temperature) AS batch_sum,
        max(temperature) AS batch_peak
    FROM m WHERE topic = 'temperature' GROUP BY batch_start
)
"""

RUNNING_TOTALS = RUNNING + """
SELECT batch_start, batch_count, batch_sum,
    CAST(sum(batch_count) OVER w AS BIGINT) AS running_count,
    CASE WHEN sum(batch_count) OVER w > 0 THEN sum(batch_sum) OVER w END AS running_sum,
    CASE WHEN sum(batch_count) OVER w > 0 THEN sum(batch_sum) OVER w / sum(batch_count) OVER w END AS running_mean
FROM b WINDOW w AS (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MAX = RUNNING + """
SELECT batch_start, batch_peak,
    greatest(0.0, coalesce(max(batch_peak) OVER (ORDER BY batch_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0)) AS running_max
FROM b
"""

RECORD_TEXT = """
SELECT topic, "partition", "offset", decode(value) AS text FROM sensor_records
"""

INTERVAL_BATCHES = """
SELECT topic, to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2) AS batch_start,
    count(*) AS records, min("timestamp") AS first_time, max("timestamp") AS last_time,
    min("offset") AS min_offset, max("offset") AS max_offset
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM sensor_records)
GROUP BY 1, 2
"""

DEDUPE_MESSAGES = """
SELECT topic, arg_min("partition", (epoch_us("timestamp"), "partition", "offset")) AS first_partition,
    arg_min("offset", (epoch_us("timestamp"), "partition", "offset")) AS first_offset,
    min("timestamp") AS first_time, count(*) AS deliveries
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM sensor_records)
GROUP BY topic, key, value
"""

SEARCH_LINES = """
SELECT topic, "partition", "offset", decode(value) AS line
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_records)
WHERE contains(decode(value), 'temperature')
"""

WORD_COUNT = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM socket_lines)
GROUP BY word
"""

METER_UNPIVOT = """
SELECT customer_id, date, hour, metric, TRY_CAST(trim(cell) AS DOUBLE) AS value
FROM (
    SELECT customer_id, date, hour, 'Power' AS metric, kw AS cell FROM meter_rows WHERE date IS DISTINCT FROM 'DATE'
    UNION ALL
    SELECT customer_id, date, hour, 'Temperature', temperature FROM meter_rows WHERE date IS DISTINCT FROM 'DATE'
    UNION ALL
    SELECT customer_id, date, hour, 'Humidity', humidity FROM meter_rows WHERE date IS DISTINCT FROM 'DATE'
)
"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL over the stored tables registered as views."""
    return {
        "reading_count": READING_COUNT,
        "batch_peak": BATCH_PEAK,
        "project_reading": PROJECT_READING,
        "search_value": SEARCH_VALUE,
        "above_threshold": ABOVE_THRESHOLD,
        "out_of_range": OUT_OF_RANGE,
        "patient_triage": PATIENT_TRIAGE,
        "climate_ranking": CLIMATE_RANKING,
        "top_readings": TOP_READINGS,
        "sort_readings": SORT_READINGS,
        "health_alerts": HEALTH_ALERTS,
        "top_devices": TOP_DEVICES,
        "running_totals": RUNNING_TOTALS,
        "running_max": RUNNING_MAX,
        "record_text": RECORD_TEXT,
        "interval_batches": INTERVAL_BATCHES,
        "dedupe_messages": DEDUPE_MESSAGES,
        "search_lines": SEARCH_LINES,
        "word_count": WORD_COUNT,
        "meter_unpivot": METER_UNPIVOT,
    }

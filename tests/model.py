"""Brute-force statement of each query's result in plain Python, used to check the Spark queries.

Everything here is a direct, row-by-row statement of what each query
returns, written independently of the Spark code paths.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
NUM_RE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
ET_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z?")


def load(folder: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    for r in rows:
        for k in ("timestamp", "received"):
            if isinstance(r.get(k), dt.datetime):
                r[k] = r[k].astimezone(UTC).replace(tzinfo=None)
    return rows


def distinct_records(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def parse_value(value: bytes | None):
    """('ok', [messages]) or (reason, None)."""
    if value is None:
        return "null", None
    try:
        j = json.loads(value.decode("utf-8"))
    except Exception:
        return "invalid", None
    if isinstance(j, dict):
        return "ok", [j]
    if isinstance(j, list) and all(isinstance(e, dict) for e in j):
        return "ok", j
    return "invalid", None


def messages(rows: list[dict], topics=None) -> list[dict]:
    out = []
    for r in distinct_records(rows):
        if topics is not None and r["topic"] not in topics:
            continue
        try:
            value = json.loads((r["value"] or b"").decode("utf-8"))
        except ValueError:
            continue
        for i, m in enumerate(value if isinstance(value, list) else [value]):
            if isinstance(m, dict):
                out.append({**r, "msg_index": i, "msg": m})
    return out


def get(obj, path: str):
    for part in path.split("."):
        if not isinstance(obj, dict) or part not in obj:
            return None
        obj = obj[part]
    return obj


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def num(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM_RE.fullmatch(v.strip()):
        return float(v.strip())
    return None


def reading(m, name):
    return num(get(m, f"payload.data.{name}"))


def event_time_text(m):
    t = m.get("eventTime")
    if t is None:
        t = m.get("timestamp")
    return text(t)


def parse_time(t):
    if not isinstance(t, str):
        return None
    g = ET_RE.fullmatch(t)
    if not g:
        return None
    frac = (g.group(7) or ".")[1:].ljust(6, "0")
    try:
        return dt.datetime(*[int(g.group(i)) for i in range(1, 7)], int(frac or 0))
    except ValueError:
        return None


def device(topic, m):
    return text(m.get("deviceId")) if topic == "health" else text(m.get("guid"))


def floor_seconds(ts: dt.datetime, seconds: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    width = seconds * 1_000_000
    return epoch + dt.timedelta(microseconds=micros - micros % width)


def batch(ts):
    return floor_seconds(ts, 2)


def numeric_fields(obj) -> dict:
    if not isinstance(obj, dict):
        return {}
    return {k: num(v) for k, v in obj.items() if num(v) is not None}


def mean(xs):
    return sum(xs) / len(xs) if xs else None


def stddev(xs):
    if len(xs) < 2:
        return None
    m = mean(xs)
    return math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))


def pearson(pairs):
    pairs = [(x, y) for x, y in pairs if x is not None and y is not None]
    n = len(pairs)
    if n < 2:
        return n, None
    mx = mean([p[0] for p in pairs])
    my = mean([p[1] for p in pairs])
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    if sxx <= 1e-12 or syy <= 1e-12:
        return n, None
    return n, sxy / math.sqrt(sxx * syy)


def group(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out

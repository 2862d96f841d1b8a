"""Raw line queries and reassembly of line-fragmented documents."""

import json
import re

import model
from helpers import assert_same
from sensorlake.plans import line_queries as q

# Characters with the Unicode White_Space property.
WS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
FEEDS = {"power": "Power", "temperature_f": "Temperature", "humidity_pct": "Humidity"}


def _lines(folder, topics=None):
    out = []
    for r in model.distinct_records(model.load(folder, "line_records")):
        if topics is None or r["topic"] in topics:
            out.append({**r, "line": r["value"].decode("utf-8")})
    return out


def test_search_and_strip(spark, folder):
    lines = _lines(folder)
    assert_same(q.search_lines(spark, folder), [l for l in lines if "temperature" in l["line"]],
                ["topic", "partition", "offset", "line"])
    assert_same(q.strip_whitespace(spark, folder),
                [{**l, "stripped": re.sub(WS, "", l["line"])} for l in lines],
                ["topic", "partition", "offset", "stripped"])


def _number(t):
    m = re.fullmatch(r'"?([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"?', t)
    return float(m.group(1)) if m else None


def test_route_metrics(spark, folder):
    expected = []
    for l in _lines(folder, {"temperature"}):
        for key in ("temperature", "humidity"):
            m = re.search(f'"{key}"{WS}*:{WS}*"?(-?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)?', l["line"])
            if m:
                value = float(m.group(1)) if m.group(1) else None
                expected.append({**l, "metric": key, "value": value})
                break
    assert_same(q.route_metrics(spark, folder), expected)


def _feed_values(folder):
    out = []
    for l in _lines(folder, set(FEEDS)):
        key = FEEDS[l["topic"]]
        m = re.search(f'"{key}"{WS}*:([^,]*)', l["line"])
        if m:
            text = re.sub(f"^{WS}+|{WS}+$", "", m.group(1))
            out.append({**l, "value_text": text, "value": _number(text)})
    return out


def test_extract_metric(spark, folder):
    assert_same(q.extract_metric(spark, folder), _feed_values(folder),
                ["topic", "partition", "offset", "value_text", "value"])


def test_sort_values(spark, folder):
    expected = []
    for t, rows in model.group(_feed_values(folder), lambda r: r["topic"]).items():
        numeric = sorted(rows, key=lambda r: (r["value"] is None, r["value"] or 0, r["partition"], r["offset"]))
        lexical = sorted(rows, key=lambda r: (r["value_text"].encode("utf-8"), r["partition"], r["offset"]))
        n_rank = {id(r): i + 1 for i, r in enumerate(numeric)}
        l_rank = {id(r): i + 1 for i, r in enumerate(lexical)}
        expected += [{**r, "numeric_rank": n_rank[id(r)], "lexical_rank": l_rank[id(r)]} for r in rows]
    assert_same(q.sort_values(spark, folder), expected)


def test_meter_report(spark, folder):
    rows = []
    for l in _lines(folder, set(FEEDS)):
        stripped = re.sub(WS, "", l["line"])
        key = f'"{FEEDS[l["topic"]]}":'
        if key in stripped:
            text = stripped.split(key, 1)[1].split(",", 1)[0]
            rows.append({**l, "value_text": text, "value": _number(text) if text else None,
                         "batch_start": model.batch(l["timestamp"])})
    expected = []
    for _, group in model.group(rows, lambda r: (r["topic"], r["batch_start"])).items():
        ordered = sorted(group, key=lambda r: (r["value"] is None, r["value"] or 0, r["partition"], r["offset"]))
        expected += [{**r, "rank": i + 1, "batch_values": len(group)} for i, r in enumerate(ordered)]
    assert_same(q.meter_report(spark, folder), expected)


def test_temperature_average(spark, folder):
    per = {}
    for l in _lines(folder, {"temperature"}):
        m = re.search(f'"temperature"{WS}*:{WS}*"?(-?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)', l["line"])
        per.setdefault(model.batch(l["timestamp"]), []).append(float(m.group(1)) if m else None)
    expected, count, total = [], 0, 0.0
    for b in sorted(per):
        vals = [v for v in per[b] if v is not None]
        count += len(vals)
        total += sum(vals)
        expected.append({"batch_start": b, "batch_values": len(vals), "running_count": count,
                         "running_sum": total, "running_mean": total / count if count else None})
    assert_same(q.temperature_average(spark, folder), expected)


def reassemble_model(lines):
    """The reassembly rules applied line by line in offset order."""
    out = []
    for (topic, part), rows in model.group(lines, lambda l: (l["topic"], l["partition"])).items():
        rows = sorted(rows, key=lambda l: l["offset"])
        current = None

        def close():
            if current is None:
                return
            text = "\n".join(p for _, p in current["pieces"])
            compact = "".join(
                tok if tok.startswith('"') else re.sub(WS, "", tok)
                for tok in re.findall(r'"(?:[^"\\]|\\.)*"|[^"]+', text)
            )
            compact = re.sub(r"^\[", "", compact)
            compact = re.sub(r"[,\]]+$", "", compact)
            try:
                obj = json.loads(compact)
            except Exception:
                return
            if isinstance(obj, dict):
                offsets = {o for o, _ in current["pieces"]}
                out.append({"topic": topic, "partition": part, "first_offset": min(offsets),
                            "msg_index": 0, "last_offset": max(offsets), "lines": len(offsets),
                            "message": obj, "first_time": current["time"]})

        for l in rows:
            line = l["line"]
            try:
                whole = json.loads(re.sub(WS, " ", line))
            except Exception:
                whole = None
            if isinstance(whole, list):
                close()
                current = None
                for i, e in enumerate(whole):
                    if isinstance(e, dict):
                        out.append({"topic": topic, "partition": part, "first_offset": l["offset"],
                                    "msg_index": i, "last_offset": l["offset"], "lines": 1, "message": e,
                                    "first_time": l["timestamp"]})
                continue
            trimmed = re.sub(f"^{WS}*", "", line)
            pieces = ["},", trimmed[2:]] if trimmed.startswith("},{") else [line]
            for piece in pieces:
                head = re.sub(f"^{WS}*", "", piece)
                if head.startswith("{") or head.startswith("[{"):
                    close()
                    current = {"pieces": [(l["offset"], piece)], "time": l["timestamp"]}
                elif current is not None:
                    current["pieces"].append((l["offset"], piece))
                    if re.fullmatch(r"[\s},]*\][\s,]*", head):
                        close()
                        current = None
        close()
    return out


def test_reassemble_fragments(spark, folder):
    expected = reassemble_model(_lines(folder))
    df = q.reassemble_fragments(spark, folder)
    got = {(r.topic, r.partition, r.first_offset, r.msg_index): r for r in df.collect()}
    want = {(e["topic"], e["partition"], e["first_offset"], e["msg_index"]): e for e in expected}
    assert got.keys() == want.keys()
    for k, e in want.items():
        r = got[k]
        assert (r.last_offset, r.lines) == (e["last_offset"], e["lines"])
        assert json.loads(r.message) == e["message"]


def test_unassembled_lines_cover_the_rest(spark, folder):
    messages = q.reassemble_fragments(spark, folder).collect()
    used = {(m.topic, m.partition, o) for m in messages for o in range(m.first_offset, m.last_offset + 1)}
    lines = _lines(folder)
    left = {(r.topic, r.partition, r.offset) for r in q.unassembled_lines(spark, folder).collect()}
    assert left == {(l["topic"], l["partition"], l["offset"]) for l in lines} - used


def test_temperature_monitor(spark, folder):
    msgs = [m for m in reassemble_model(_lines(folder, {"temperature"}))]
    per = {}
    for m in msgs:
        v = model.reading(m["message"], "temperature")
        if v is not None:
            per.setdefault(model.batch(m["first_time"]), []).append(v)
    expected, best = [], 0.0
    for b in sorted(per):
        vs = per[b]
        best = max(best, max(vs))
        expected.append({"batch_start": b, "readings": len(vs), "batch_peak": max(vs), "running_peak": best,
                         "equal_100": sum(v == 100.0 for v in vs), "above_85": sum(v > 85 for v in vs)})
    assert_same(q.temperature_monitor(spark, folder), expected)

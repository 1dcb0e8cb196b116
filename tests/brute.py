"""Plain-Python statements of what the jobs compute, for small inputs.

Each function restates a job's meaning record by record with the standard
library, independent of Spark, so tests can compare whole results.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

import pandas as pd

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ASCII_SPACE = " \t\n\r\x0b\x0c"


def json_int(v):
    if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
        return v
    return None


def seconds_of(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip(ASCII_SPACE)
        if DECIMAL.match(t):
            return float(t)
    return None


def event_second_of(sec):
    """Whole epoch second of the event time, or None when out of range."""
    if sec is None or math.isnan(sec) or math.isinf(sec):
        return None
    whole = math.floor(sec)
    if not (-9223372036854 <= whole <= 9223372036854):
        return None
    return whole


def payload(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_rows(envelopes: pd.DataFrame) -> list[dict]:
    """Readings with incident seconds, one per distinct record."""
    seen = set()
    out = []
    for r in envelopes.itertuples(index=False):
        rid = (r.topic, r.partition, r.offset)
        if rid in seen:
            continue
        seen.add(rid)
        p = payload(r.value) or {}
        sec = seconds_of(p.get("timestamp"))
        out.append({
            "topic": r.topic, "partition": r.partition, "offset": r.offset,
            "key": None if r.key is None else bytes(r.key).decode("utf-8", errors="replace"),
            "broker_time": r.timestamp,
            "sensor_id": json_int(p.get("id")),
            "event_second": event_second_of(sec),
            "temperature": json_int(p.get("temperature")),
            "humidity": json_int(p.get("humidity")),
            "incident_seconds": sec,
        })
    return out


# ----------------------------------------------------------------- helpers

def micros(ts) -> int | None:
    if ts is None or (not isinstance(ts, (int, float)) and pd.isna(ts)):
        return None
    return int(pd.Timestamp(ts).value // 1000)


def readings(envelopes: pd.DataFrame) -> list[dict]:
    """Decoded readings with ``et`` (event micros) and ``bt`` (broker micros)."""
    out = []
    for r in decode_rows(envelopes):
        r = dict(r)
        r["et"] = None if r["event_second"] is None else r["event_second"] * 1_000_000
        r["bt"] = micros(r["broker_time"])
        out.append(r)
    return out


def unquote(k):
    if k is not None and len(k) >= 2 and k.startswith('"') and k.endswith('"'):
        return k[1:-1]
    return k


def mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


def window_averages(rows, size=60, slide=30, by=("topic",)):
    groups = {}
    for r in rows:
        if r["et"] is None:
            continue
        sec = r["et"] // 1_000_000
        first = (sec // slide) * slide
        for k in range(size // slide):
            ws = first - k * slide
            if ws <= sec < ws + size:
                groups.setdefault(tuple(r[c] for c in by) + (ws,), []).append(r)
    out = []
    for key, rs in groups.items():
        ws = key[-1]
        out.append({**dict(zip(by, key[:-1])), "window_start": ws * 1_000_000,
                    "window_end": (ws + size) * 1_000_000,
                    "t_avg": mean(r["temperature"] for r in rs), "h_avg": mean(r["humidity"] for r in rs),
                    "n_readings": len(rs)})
    return out


INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def typed_rules(raw: pd.DataFrame) -> list[dict]:
    out = []
    for r in raw.to_dict("records"):
        t = {k: (None if v is None else v.strip(ASCII_SPACE)) for k, v in r.items()}

        def as_int(v):
            if v is not None and INT_TEXT.match(v) and -2**31 <= int(v) < 2**31:
                return int(v)
            return None

        def as_float(v):
            return float(v) if v is not None and DECIMAL.match(v) else None

        row = {"id": as_int(t["id"]), "code": as_int(t["code"]), "message": t["message"]}
        for c in ["humidity_min", "humidity_max", "temperature_min", "temperature_max"]:
            row[c] = as_float(t[c])

        def open_band(lo, hi):
            return row[lo] is not None and row[hi] is not None and row[lo] < row[hi]

        row["usable"] = row["code"] is not None and (
            open_band("temperature_min", "temperature_max") or open_band("humidity_min", "humidity_max"))
        out.append(row)
    return out


def band_hits(t_avg, h_avg, rule):
    hits = []
    for measure, v, lo, hi in [("temperature", t_avg, rule["temperature_min"], rule["temperature_max"]),
                               ("humidity", h_avg, rule["humidity_min"], rule["humidity_max"])]:
        if v is not None and lo is not None and hi is not None and lo < v < hi:
            hits.append(measure)
    return hits


def window_alerts(windows, rules, by=("topic",)):
    out = []
    for w in windows:
        for rule in rules:
            for m in band_hits(w["t_avg"], w["h_avg"], rule):
                out.append({**{c: w[c] for c in by}, "window_start": w["window_start"],
                            "window_end": w["window_end"], "t_avg": w["t_avg"], "h_avg": w["h_avg"],
                            "code": rule["code"], "message": rule["message"], "measure": m, "rule_id": rule["id"]})
    return out


def ordered(rows, *required):
    """Readings with sensor, time and required fields, sorted per sensor."""
    keep = [r for r in rows if r["sensor_id"] is not None and r["et"] is not None
            and all(r[c] is not None for c in required)]
    keep.sort(key=lambda r: (r["sensor_id"], r["et"], r["bt"], r["topic"], r["partition"], r["offset"]))
    by = {}
    for r in keep:
        by.setdefault(r["sensor_id"], []).append(r)
    return by


def runs(seq, same):
    """Split a list into maximal runs where same(prev, cur) holds."""
    out = []
    for r in seq:
        if out and same(out[-1][-1], r):
            out[-1].append(r)
        else:
            out.append([r])
    return out

"""Published-alert analysis against plain Python."""

import json
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from roomwatch.plans import reports
from tests import brute
from tests.compare import assert_same

DAY = 86_400_000_000
HOUR = 3_600_000_000
PLAIN = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")


def iso_micros(text):
    if not isinstance(text, str):
        return None
    t = text.strip()
    try:
        if t.endswith("Z"):
            t = t[:-1] + "+00:00"
        d = datetime.fromisoformat(t)
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return int((d - brute.EPOCH).total_seconds() * 1_000_000)


def code_of(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str):
        t = v.strip(brute.ASCII_SPACE)
        if brute.INT_TEXT.match(t) and -2**31 <= int(t) < 2**31:
            return int(t)
    return None


def num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def window_records(env):
    out, seen = [], set()
    for r in env.itertuples(index=False):
        rid = (r.topic, r.partition, r.offset)
        if not r.topic.endswith("_spark_streaming_out") or rid in seen:
            continue
        seen.add(rid)
        p = brute.payload(r.value) or {}
        w = p.get("window") if isinstance(p.get("window"), dict) else {}
        ts = p.get("timestamp")
        emitted = None
        if isinstance(ts, str) and PLAIN.match(ts):
            emitted = iso_micros(ts)
        out.append({"topic": r.topic, "partition": r.partition, "offset": r.offset,
                    "broker_time": brute.micros(r.timestamp),
                    "key": None if r.key is None else bytes(r.key).decode("utf-8", errors="replace"),
                    "window_start": iso_micros(w.get("start")), "window_end": iso_micros(w.get("end")),
                    "t_avg": num(p.get("t_avg")), "h_avg": num(p.get("h_avg")), "code": code_of(p.get("code")),
                    "message": p.get("message") if isinstance(p.get("message"), str) else None,
                    "emitted_at": emitted})
    return out


def finals(records):
    groups = {}
    for r in records:
        if r["window_start"] is not None and r["code"] is not None:
            groups.setdefault((r["topic"], r["window_start"], r["code"]), []).append(r)
    out = []
    for k, rs in groups.items():
        last = max(rs, key=lambda r: (r["broker_time"], r["partition"], r["offset"]))
        out.append({**last, "n_emissions": len(rs), "first_broker_time": min(r["broker_time"] for r in rs)})
    return out


def threshold_records(env):
    out, seen = [], set()
    for r in env.itertuples(index=False):
        rid = (r.topic, r.partition, r.offset)
        measure = ("temperature" if r.topic.endswith("_temperature_alert")
                   else "humidity" if r.topic.endswith("_humidity_alert") else None)
        if measure is None or rid in seen:
            continue
        seen.add(rid)
        p = brute.payload(r.value) or {}
        key = None if r.key is None else brute.unquote(bytes(r.key).decode("utf-8", errors="replace"))
        out.append({"topic": r.topic, "partition": r.partition, "offset": r.offset,
                    "broker_time": brute.micros(r.timestamp), "measure": measure, "key": key,
                    "detected_at": brute.seconds_of(p.get("timestamp")),
                    "incident_at": brute.seconds_of(p.get("incident_timestamp")),
                    "value": brute.json_int(p.get(measure))})
    return out


def dedup(records):
    groups = {}
    for r in records:
        if r["incident_at"] is not None:
            groups.setdefault((r["topic"], r["key"], r["incident_at"]), []).append(r)
    out = []
    for (topic, key, inc), rs in groups.items():
        first = min(rs, key=lambda r: (r["broker_time"], r["partition"], r["offset"]))
        det = [r["detected_at"] for r in rs if r["detected_at"] is not None]
        out.append({"topic": topic, "key": key, "incident_at": inc, "measure": first["measure"],
                    "value": first["value"], "first_detected_at": min(det) if det else None,
                    "n_records": len(rs), "replayed": bool(det) and max(det) - min(det) > 60})
    return out


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    env = pd.read_parquet(f"{data_dir}/alert_envelopes.parquet")
    return data_dir, env


def no_bad_text(df, rows, col):
    return (df.where(df[col].isNull() | ~df[col].contains("�")),
            [r for r in rows if r[col] is None or "�" not in r[col]])


def test_window_alert_decode_and_finals(spark, case):
    data_dir, env = case
    recs = window_records(env)
    cols = ["topic", "partition", "offset", "broker_time", "key", "window_start", "window_end", "t_avg", "h_avg",
            "code", "message", "emitted_at"]
    assert_same(*no_bad_text(reports.window_alert_messages_decode(spark, data_dir), recs, "key"), cols)
    cols = ["topic", "window_start", "code", "window_end", "t_avg", "h_avg", "message", "n_emissions",
            "first_broker_time"]
    assert_same(reports.final_window_alerts(spark, data_dir), finals(recs), cols)


def test_threshold_decode_dedup_latency(spark, case):
    data_dir, env = case
    recs = threshold_records(env)
    cols = ["topic", "partition", "offset", "broker_time", "measure", "key", "detected_at", "incident_at", "value"]
    assert_same(*no_bad_text(reports.threshold_alerts_decode(spark, data_dir), recs, "key"), cols)
    cols = ["topic", "key", "incident_at", "measure", "value", "first_detected_at", "n_records", "replayed"]
    assert_same(*no_bad_text(reports.threshold_alert_dedup(spark, data_dir), dedup(recs), "key"), cols)
    groups = {}
    for r in recs:
        if r["detected_at"] is not None and r["incident_at"] is not None:
            groups.setdefault((r["topic"], r["broker_time"] // DAY), []).append(r["detected_at"] - r["incident_at"])
    exp = [{"topic": k[0], "day": k[1], "n": len(v), "avg_latency_s": sum(v) / len(v), "max_latency_s": max(v),
            "n_over_10min": sum(x > 600 for x in v)} for k, v in groups.items()]
    assert_same(reports.alert_detection_latency(spark, data_dir), exp,
                ["topic", "day", "n", "avg_latency_s", "max_latency_s", "n_over_10min"], tol=1e-3)


def test_topic_hourly_volume(spark, case):
    data_dir, env = case
    groups = {}
    for r in env.itertuples(index=False):
        g = groups.setdefault((r.topic, brute.micros(r.timestamp) // HOUR * HOUR), {"rows": 0, "ids": set(), "nk": set()})
        g["rows"] += 1
        g["ids"].add((r.partition, r.offset))
        if r.key is None:
            g["nk"].add((r.partition, r.offset))
    exp = [{"topic": k[0], "hour": k[1], "n_rows": g["rows"], "n_records": len(g["ids"]), "n_null_key": len(g["nk"])}
           for k, g in groups.items()]
    assert_same(reports.alert_topic_hourly_volume(spark, data_dir), exp,
                ["topic", "hour", "n_rows", "n_records", "n_null_key"])


def test_source_match(spark, case):
    data_dir, env = case
    incidents = dedup(threshold_records(env))
    readings = brute.readings(pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet"))
    index = {}
    for r in readings:
        if r["key"] is not None and r["incident_seconds"] is not None:
            site = r["topic"][: -len("_building_sensors")] if r["topic"].endswith("_building_sensors") else r["topic"]
            index.setdefault((site, brute.unquote(r["key"])), []).append(r)
    exp = []
    for a in incidents:
        site = re.sub(r"(_temperature_alert|_humidity_alert)$", "", a["topic"])
        m = [r for r in index.get((site, a["key"]), []) if abs(r["incident_seconds"] - a["incident_at"]) <= 1e-6]
        exp.append({"topic": a["topic"], "key": a["key"], "incident_at": a["incident_at"], "n_matches": len(m),
                    "source_offset": min((r["offset"] for r in m), default=None),
                    "consistent": any(r[a["measure"]] == a["value"] and a["value"] is not None for r in m)})
    got = reports.threshold_alert_source_match(spark, data_dir)
    assert_same(*no_bad_text(got, exp, "key"), ["topic", "key", "incident_at", "n_matches", "source_offset",
                                                 "consistent"])


def test_rule_drift_and_reconciliation(spark, case):
    data_dir, env = case
    fin = finals(window_records(env))
    rules = brute.typed_rules(pd.read_parquet(f"{data_dir}/alert_rules.parquet"))
    codes = {r["code"] for r in rules if r["code"] is not None}
    pairs = {(r["code"], r["message"]) for r in rules if r["code"] is not None}
    groups = {}
    for f in fin:
        groups[(f["topic"], f["code"], f["message"])] = groups.get((f["topic"], f["code"], f["message"]), 0) + 1
    exp = []
    for (topic, code, msg), n in groups.items():
        problem = "unknown_code" if code not in codes else None if (code, msg) in pairs else "message_changed"
        if problem:
            exp.append({"topic": topic, "code": code, "message": msg, "problem": problem, "n_alerts": n})
    assert_same(reports.alert_rule_drift(spark, data_dir), exp, ["topic", "code", "message", "problem", "n_alerts"])
    readings = brute.readings(pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet"))
    rec = {}
    for a in brute.window_alerts(brute.window_averages(readings), rules):
        if a["code"] is not None:
            rec[(a["topic"][: -len("_building_sensors")], a["window_start"], a["code"])] = a["t_avg"]
    pub = {(f["topic"][: -len("_spark_streaming_out")], f["window_start"], f["code"]): f["t_avg"] for f in fin}
    exp = [{"site": k[0], "window_start": k[1], "code": k[2],
            "status": "both" if k in rec and k in pub else "missing" if k in rec else "unexpected",
            "t_avg_recomputed": rec.get(k), "t_avg_published": pub.get(k)} for k in set(rec) | set(pub)]
    assert_same(reports.alert_reconciliation(spark, data_dir), exp,
                ["site", "window_start", "code", "status", "t_avg_recomputed", "t_avg_published"])


def test_rule_validation_report(spark, case):
    data_dir, _ = case
    raw = pd.read_parquet(f"{data_dir}/alert_rules.parquet")
    cols = ["id", "humidity_min", "humidity_max", "temperature_min", "temperature_max", "code", "message"]
    recs = raw[cols].to_dict("records")
    texts = ["|".join("" if r[c] is None else r[c] for c in cols) for r in recs]
    count = {t: texts.count(t) for t in texts}

    def trim(v):
        return None if v is None else v.strip(brute.ASCII_SPACE)

    variants = {}
    for r, t in zip(recs, texts):
        if r["id"] is not None:
            variants.setdefault(trim(r["id"]), set()).add(t)
    exp = {}
    for r, t in zip(recs, texts):
        tr = {c: trim(r[c]) for c in cols}
        probs = set()
        if tr["id"] is None or not brute.INT_TEXT.match(tr["id"]):
            probs.add("bad_id")
        if tr["code"] is None or not brute.INT_TEXT.match(tr["code"]):
            probs.add("bad_code")
        nums = {}
        for c in cols[1:5]:
            if tr[c] is None or tr[c] == "":
                probs.add("missing_bound")
            elif not brute.DECIMAL.match(tr[c]):
                probs.add("bad_bound")
            else:
                nums[c] = float(tr[c])
        for lo, hi in [("humidity_min", "humidity_max"), ("temperature_min", "temperature_max")]:
            if lo in nums and hi in nums and nums[lo] >= nums[hi] and not (nums[lo] == nums[hi] == -999):
                probs.add("inverted_band")
        if r["id"] is not None and len(variants[tr["id"]]) > 1:
            probs.add("duplicate_id")
        if count[t] > 1:
            probs.add("duplicate_row")
        if tr["message"] is None or tr["message"] == "":
            probs.add("empty_message")
        for p in probs:
            exp[(t, p)] = {"row_text": t, "problem": p, "n_rows": count[t]}
    assert_same(reports.rule_validation_report(spark, data_dir), list(exp.values()), ["row_text", "problem", "n_rows"])

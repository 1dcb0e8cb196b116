"""Feed-health, lateness, rule-file and published-alert reports against
plain Python, on the small and the odd data sets."""

from datetime import datetime

import pandas as pd
import pytest

from roomwatch.plans import reports
from tests import brute
from tests.compare import assert_same

DAY = 86_400_000_000
HOUR = 3_600_000_000


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    env = pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet")
    alerts_env = pd.read_parquet(f"{data_dir}/alert_envelopes.parquet")
    raw_rules = pd.read_parquet(f"{data_dir}/alert_rules.parquet")
    return data_dir, env, brute.readings(env), alerts_env, raw_rules


def test_duplicates_and_gaps(spark, case):
    data_dir, env, rows, _, _ = case
    counts = env.groupby(["topic", "partition", "offset"]).size().reset_index(name="copies")
    exp = counts[counts.copies >= 2].to_dict("records")
    assert_same(reports.duplicate_record_report(spark, data_dir), exp, ["topic", "partition", "offset", "copies"])
    gaps = []
    for (topic, part), g in env.drop_duplicates(["topic", "partition", "offset"]).groupby(["topic", "partition"]):
        g = g.sort_values("offset")
        offs, times = g.offset.tolist(), [brute.micros(t) for t in g.timestamp]
        for (a, ta), (b, tb) in zip(zip(offs, times), zip(offs[1:], times[1:])):
            if b > a + 1:
                gaps.append({"topic": topic, "partition": part, "gap_start": a + 1, "gap_end": b - 1,
                             "n_missing": b - a - 1, "before_time": ta, "after_time": tb})
    cols = ["topic", "partition", "gap_start", "gap_end", "n_missing", "before_time", "after_time"]
    assert_same(reports.offset_gap_report(spark, data_dir), gaps, cols)


def test_partition_volume_and_daily_summary(spark, case):
    data_dir, env, rows, _, _ = case
    d = env.drop_duplicates(["topic", "partition", "offset"])
    vol = {}
    for r in d.itertuples(index=False):
        k = (r.topic, r.partition, brute.micros(r.timestamp) // HOUR * HOUR)
        v = vol.setdefault(k, [0, 0, None, None])
        v[0] += 1
        v[1] += 0 if r.value is None else len(r.value)
        v[2] = r.offset if v[2] is None else min(v[2], r.offset)
        v[3] = r.offset if v[3] is None else max(v[3], r.offset)
    exp = [{"topic": k[0], "partition": k[1], "hour": k[2], "n_records": v[0], "bytes": v[1],
            "min_offset": v[2], "max_offset": v[3]} for k, v in vol.items()]
    assert_same(reports.partition_hourly_volume(spark, data_dir), exp,
                ["topic", "partition", "hour", "n_records", "bytes", "min_offset", "max_offset"])
    days = {}
    for r in rows:
        k = (r["topic"], r["bt"] // DAY)
        v = days.setdefault(k, {"n_records": 0, "n_readings": 0, "s": set(), "t": 0, "h": 0})
        v["n_records"] += 1
        v["n_readings"] += r["et"] is not None and (r["temperature"] is not None or r["humidity"] is not None)
        if r["sensor_id"] is not None:
            v["s"].add(r["sensor_id"])
        v["t"] += r["temperature"] is not None and r["temperature"] > 40
        v["h"] += r["humidity"] is not None and (r["humidity"] < 20 or r["humidity"] > 80)
    exp = [{"topic": k[0], "day": k[1], "n_records": v["n_records"], "n_readings": v["n_readings"],
            "n_sensors": len(v["s"]), "n_temperature_alerts": v["t"], "n_humidity_alerts": v["h"]}
           for k, v in days.items()]
    assert_same(reports.daily_topic_summary(spark, data_dir), exp,
                ["topic", "day", "n_records", "n_readings", "n_sensors", "n_temperature_alerts", "n_humidity_alerts"])


def test_malformed_counts(spark, case):
    data_dir, env, rows, _, _ = case
    import json
    by_id = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    counts = {}
    for r in env.drop_duplicates(["topic", "partition", "offset"]).itertuples(index=False):
        d = by_id[(r.topic, r.partition, r.offset)]
        reasons = []
        if r.value is None:
            reasons.append("null_value")
        else:
            try:
                obj = json.loads(bytes(r.value).decode("utf-8"))
                if not isinstance(obj, dict):
                    reasons.append("not_object")
                else:
                    reasons += [n for n, c in [("no_event_time", d["et"] is None),
                                               ("no_sensor_id", d["sensor_id"] is None),
                                               ("temperature_null", d["temperature"] is None),
                                               ("humidity_null", d["humidity"] is None)] if c]
            except (UnicodeDecodeError, ValueError):
                reasons.append("not_json")
        if d["et"] is not None and d["et"] - d["bt"] > 300_000_000:
            reasons.append("future_time")
        for reason in reasons:
            k = (r.topic, d["bt"] // DAY, reason)
            counts[k] = counts.get(k, 0) + 1
    exp = [{"topic": k[0], "day": k[1], "reason": k[2], "n_records": n} for k, n in counts.items()]
    assert_same(reports.malformed_payload_counts(spark, data_dir), exp, ["topic", "day", "reason", "n_records"])


def test_lag_stats_and_out_of_range(spark, case):
    data_dir, _, rows, _, _ = case
    groups = {}
    for r in rows:
        if r["et"] is not None:
            groups.setdefault((r["topic"], r["bt"] // DAY), []).append((r["bt"] - r["et"]) / 1e6)
    exp = [{"topic": k[0], "day": k[1], "n": len(v), "min_lag_s": min(v), "max_lag_s": max(v),
            "avg_lag_s": sum(v) / len(v), "n_late_60s": sum(x > 60 for x in v)} for k, v in groups.items()]
    assert_same(reports.event_time_lag_stats(spark, data_dir), exp,
                ["topic", "day", "n", "min_lag_s", "max_lag_s", "avg_lag_s", "n_late_60s"], tol=1e-3)
    exp = []
    for r in rows:
        bt = r["temperature"] is not None and not -40 <= r["temperature"] <= 85
        bh = r["humidity"] is not None and not 0 <= r["humidity"] <= 100
        if bt or bh:
            exp.append({**r, "event_time": r["et"], "bad_temperature": bt, "bad_humidity": bh})
    assert_same(reports.out_of_range_readings(spark, data_dir), exp,
                ["topic", "partition", "offset", "sensor_id", "event_time", "temperature", "humidity",
                 "bad_temperature", "bad_humidity"])


def test_key_conflicts_and_stale(spark, case):
    data_dir, env, rows, _, _ = case
    by_key, by_id = {}, {}
    for r in rows:
        if r["key"] is not None and r["sensor_id"] is not None:
            k = brute.unquote(r["key"])
            by_key.setdefault(k, []).append(r["sensor_id"])
            by_id.setdefault(r["sensor_id"], []).append(k)
    exp = [{"kind": "key", "value": k, "n_distinct": len(set(v)), "n_records": len(v)}
           for k, v in by_key.items() if len(set(v)) >= 2]
    exp += [{"kind": "sensor", "value": str(k), "n_distinct": len(set(v)), "n_records": len(v)}
            for k, v in by_id.items() if len(set(v)) >= 2]
    got = reports.key_id_conflicts(spark, data_dir)
    assert_same(got.where(~got.value.contains("�")), [e for e in exp if "�" not in e["value"]],
                ["kind", "value", "n_distinct", "n_records"])
    t_max = max(brute.micros(t) for t in env.timestamp)
    last = {}
    for r in rows:
        if r["sensor_id"] is not None and r["et"] is not None:
            v = last.setdefault(r["sensor_id"], [r["et"], r["bt"]])
            v[0], v[1] = max(v[0], r["et"]), max(v[1], r["bt"])
    exp = [{"sensor_id": s, "last_event_time": v[0], "last_broker_time": v[1], "stale": v[1] < t_max - HOUR}
           for s, v in last.items()]
    assert_same(reports.stale_sensors(spark, data_dir), exp,
                ["sensor_id", "last_event_time", "last_broker_time", "stale"])


def late_pairs(rows):
    timed = sorted((r for r in rows if r["et"] is not None),
                   key=lambda r: (r["bt"], r["topic"], r["partition"], r["offset"]))
    out, m = [], None
    for r in timed:
        if m is not None:
            sec = r["et"] // 1_000_000
            first = sec // 30 * 30
            for ws in (first, first - 30):
                if (ws + 60) * 1_000_000 <= m - 10_000_000:
                    out.append({**r, "event_time": r["et"], "window_start": ws * 1_000_000,
                                "lateness_s": (m - r["et"]) // 1_000_000})
        m = r["et"] if m is None else max(m, r["et"])
    return out


def test_late_readings_and_loss(spark, case):
    data_dir, _, rows, _, _ = case
    late = late_pairs(rows)
    assert_same(reports.late_readings(spark, data_dir), late,
                ["topic", "partition", "offset", "event_time", "window_start", "lateness_s"])
    windows = {(w["topic"], w["window_start"]): w for w in brute.window_averages(rows)}
    dropped = {}
    for p in late:
        dropped.setdefault((p["topic"], p["window_start"]), set()).add((p["topic"], p["partition"], p["offset"]))
    members = {}
    for r in rows:
        if r["et"] is None:
            continue
        sec = r["et"] // 1_000_000
        for ws in (sec // 30 * 30, sec // 30 * 30 - 30):
            members.setdefault((r["topic"], ws * 1_000_000), []).append(r)
    exp = []
    for k, ids in dropped.items():
        kept = [r for r in members[k] if (r["topic"], r["partition"], r["offset"]) not in ids]
        exp.append({"topic": k[0], "window_start": k[1], "n_dropped": len(ids),
                    "t_avg_all": windows[k]["t_avg"], "h_avg_all": windows[k]["h_avg"],
                    "t_avg_kept": brute.mean(r["temperature"] for r in kept),
                    "h_avg_kept": brute.mean(r["humidity"] for r in kept)})
    assert_same(reports.watermark_loss_by_window(spark, data_dir), exp,
                ["topic", "window_start", "n_dropped", "t_avg_all", "t_avg_kept", "h_avg_all", "h_avg_kept"])


def test_rule_reports(spark, case):
    data_dir, _, rows, _, raw = case
    rules = brute.typed_rules(raw)
    windows = brute.window_averages(rows)
    exp = []
    for rule in rules:
        hits = [(w["window_start"], m) for w in windows for m in brute.band_hits(w["t_avg"], w["h_avg"], rule)]
        exp.append({"id": rule["id"], "code": rule["code"], "message": rule["message"],
                    "n_temperature": sum(m == "temperature" for _, m in hits),
                    "n_humidity": sum(m == "humidity" for _, m in hits),
                    "first_window": min((w for w, _ in hits), default=None)})
    assert_same(reports.rule_match_coverage(spark, data_dir), exp,
                ["id", "code", "message", "n_temperature", "n_humidity", "first_window"])
    bands = {}
    for rule in rules:
        if rule["id"] is None or rule["code"] is None:
            continue
        for m, lo, hi in [("temperature", "temperature_min", "temperature_max"),
                          ("humidity", "humidity_min", "humidity_max")]:
            if rule[lo] is not None and rule[hi] is not None and rule[lo] < rule[hi]:
                bands.setdefault(m, set()).add((rule["id"], rule["code"], rule[lo], rule[hi]))
    exp = []
    for m, tuples in bands.items():
        ts = sorted(tuples)
        for i, a in enumerate(ts):
            for b in ts[i + 1:]:
                lo, hi = max(a[2], b[2]), min(a[3], b[3])
                if lo < hi:
                    exp.append({"measure": m, "id_a": a[0], "code_a": a[1], "lo_a": a[2], "hi_a": a[3],
                                "id_b": b[0], "code_b": b[1], "lo_b": b[2], "hi_b": b[3], "lo": lo, "hi": hi})
    assert_same(reports.rule_band_overlaps(spark, data_dir), exp,
                ["measure", "id_a", "code_a", "lo_a", "hi_a", "id_b", "code_b", "lo_b", "hi_b", "lo", "hi"])


def test_window_reports(spark, case):
    data_dir, _, rows, _, raw = case
    rules = brute.typed_rules(raw)
    windows = brute.window_averages(rows)
    alerts = brute.window_alerts(windows, rules)
    groups = {}
    for a in alerts:
        groups.setdefault((a["topic"], a["window_start"] // HOUR * HOUR, a["code"]), []).append(a["window_start"])
    exp = [{"topic": k[0], "hour": k[1], "code": k[2], "n_alerts": len(v), "n_windows": len(set(v))}
           for k, v in groups.items()]
    assert_same(reports.alert_counts_by_code_hour(spark, data_dir), exp,
                ["topic", "hour", "code", "n_alerts", "n_windows"])
    exp = []
    for topic in {w["topic"] for w in windows}:
        ws = sorted((w for w in windows if w["topic"] == topic and w["t_avg"] is not None),
                    key=lambda w: (-w["t_avg"], w["window_start"]))[:20]
        exp += [{**w, "rank": i + 1} for i, w in enumerate(ws)]
    assert_same(reports.top_hot_windows(spark, data_dir), exp,
                ["topic", "rank", "window_start", "t_avg", "n_readings"])
    distinct = {}
    for a in alerts:
        if a["code"] is not None:
            distinct[(a["topic"], a["code"], a["window_start"])] = a
    eps = []
    for (topic, code) in {(k[0], k[1]) for k in distinct}:
        seq = sorted((a for k, a in distinct.items() if k[0] == topic and k[1] == code),
                     key=lambda a: a["window_start"])
        for run in brute.runs(seq, lambda p, c: c["window_start"] - p["window_start"] == 30_000_000):
            eps.append({"topic": topic, "code": code, "episode_start": run[0]["window_start"],
                        "episode_end": run[-1]["window_end"], "n_windows": len(run),
                        "peak_t_avg": max((a["t_avg"] for a in run if a["t_avg"] is not None), default=None),
                        "peak_h_avg": max((a["h_avg"] for a in run if a["h_avg"] is not None), default=None)})
    assert_same(reports.alert_episodes(spark, data_dir), eps,
                ["topic", "code", "episode_start", "episode_end", "n_windows", "peak_t_avg", "peak_h_avg"])


def test_threshold_daily_counts(spark, case):
    data_dir, _, rows, _, _ = case
    counts = {}
    for r in rows:
        if r["et"] is None:
            continue
        t = r["temperature"] is not None and r["temperature"] > 40
        h = r["humidity"] is not None and (r["humidity"] < 20 or r["humidity"] > 80)
        if t or h:
            v = counts.setdefault((r["key"], r["et"] // DAY), [0, 0])
            v[0] += t
            v[1] += h
    exp = [{"key": k[0], "day": k[1], "n_temperature": v[0], "n_humidity": v[1]} for k, v in counts.items()]
    got = reports.threshold_alert_daily_counts(spark, data_dir)
    assert_same(got.where(got.key.isNull() | ~got.key.contains("�")),
                [e for e in exp if e["key"] is None or "�" not in e["key"]],
                ["key", "day", "n_temperature", "n_humidity"])


def test_battery_report(spark, case):
    import json
    data_dir, env, rows, _, _ = case
    by_id = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    best = {}
    for rec in env.drop_duplicates(["topic", "partition", "offset"]).itertuples(index=False):
        d = by_id[(rec.topic, rec.partition, rec.offset)]
        p = brute.payload(rec.value) or {}
        b = brute.json_int(p.get("battery"))
        if d["sensor_id"] is None or d["et"] is None or b is None or not 0 <= b <= 100:
            continue
        fw = p.get("fw")
        fw = fw if isinstance(fw, str) else None if fw is None else json.dumps(fw)
        rank = (d["et"], d["bt"], d["topic"], d["partition"], d["offset"])
        v = best.setdefault(d["sensor_id"], {"rank": rank, "b": b, "fw": fw, "min": b, "n": 0})
        v["n"] += 1
        v["min"] = min(v["min"], b)
        if rank >= v["rank"]:
            v.update(rank=rank, b=b, fw=fw)
    exp = [{"sensor_id": s, "last_report": v["rank"][0], "battery": v["b"], "firmware": v["fw"],
            "min_battery": v["min"], "n_reports": v["n"], "low": v["b"] < 20} for s, v in best.items()]
    assert_same(reports.sensor_battery_report(spark, data_dir), exp,
                ["sensor_id", "last_report", "battery", "firmware", "min_battery", "n_reports", "low"])

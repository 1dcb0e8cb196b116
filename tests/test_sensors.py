"""Per-sensor ordered measures against plain Python, with large and tiny
time slices so the carries across slice edges are exercised."""

import pandas as pd
import pytest

from roomwatch.operators import sensors
from roomwatch.plans import core
from tests import brute
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    env = pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet")
    return core.decoded(spark, data_dir), brute.readings(env)


SLICES = [3600, 60]


@pytest.mark.parametrize("bucket", SLICES)
def test_rolling_average(case, bucket):
    df, rows = case
    exp = []
    for seq in brute.ordered(rows, "temperature").values():
        for i, r in enumerate(seq):
            window = [x["temperature"] for x in seq[max(0, i - 4): i + 1]]
            exp.append({**r, "t_avg5": sum(window) / len(window), "n_used": len(window), "event_time": r["et"]})
    cols = ["topic", "partition", "offset", "sensor_id", "event_time", "temperature", "t_avg5", "n_used"]
    assert_same(sensors.rolling_average(df, bucket_seconds=bucket), exp, cols)


@pytest.mark.parametrize("bucket", SLICES)
def test_temperature_jumps(case, bucket):
    df, rows = case
    exp = []
    for seq in brute.ordered(rows, "temperature").values():
        for prev, cur in zip(seq, seq[1:]):
            delta = cur["temperature"] - prev["temperature"]
            if abs(delta) > 5:
                minutes = (cur["et"] - prev["et"]) / 60e6
                exp.append({"sensor_id": cur["sensor_id"], "event_time": cur["et"], "temperature": cur["temperature"],
                            "prev_time": prev["et"], "prev_temperature": prev["temperature"], "delta": delta,
                            "per_minute": delta / minutes if minutes else None})
    cols = ["sensor_id", "event_time", "temperature", "prev_time", "prev_temperature", "delta", "per_minute"]
    assert_same(sensors.temperature_jumps(df, bucket_seconds=bucket), exp, cols)


@pytest.mark.parametrize("bucket", SLICES)
def test_stuck_runs(case, bucket):
    df, rows = case
    exp = []
    for seq in brute.ordered(rows, "temperature", "humidity").values():
        for run in brute.runs(seq, lambda a, b: (a["temperature"], a["humidity"]) == (b["temperature"], b["humidity"])):
            if len(run) >= 10:
                exp.append({"sensor_id": run[0]["sensor_id"], "run_start": run[0]["et"], "run_end": run[-1]["et"],
                            "temperature": run[0]["temperature"], "humidity": run[0]["humidity"],
                            "n_readings": len(run)})
    cols = ["sensor_id", "run_start", "run_end", "temperature", "humidity", "n_readings"]
    assert_same(sensors.stuck_runs(df, bucket_seconds=bucket), exp, cols)


@pytest.mark.parametrize("bucket", SLICES)
def test_hot_episodes(case, bucket):
    df, rows = case
    exp = []
    for seq in brute.ordered(rows, "temperature").values():
        for run in brute.runs(seq, lambda a, b: (a["temperature"] > 40) == (b["temperature"] > 40)):
            if run[0]["temperature"] > 40:
                exp.append({"sensor_id": run[0]["sensor_id"], "start_time": run[0]["et"], "end_time": run[-1]["et"],
                            "n_readings": len(run), "max_temperature": max(r["temperature"] for r in run)})
    cols = ["sensor_id", "start_time", "end_time", "n_readings", "max_temperature"]
    assert_same(sensors.hot_episodes(df, bucket_seconds=bucket), exp, cols)


@pytest.mark.parametrize("bucket", SLICES)
def test_sessions(case, bucket):
    df, rows = case
    exp = []
    for seq in brute.ordered(rows).values():
        for run in brute.runs(seq, lambda a, b: b["et"] - a["et"] <= 300_000_000):
            exp.append({"sensor_id": run[0]["sensor_id"], "session_start": run[0]["et"],
                        "session_end": run[-1]["et"] + 300_000_000, "n_readings": len(run),
                        "t_avg": brute.mean(r["temperature"] for r in run)})
    cols = ["sensor_id", "session_start", "session_end", "n_readings", "t_avg"]
    assert_same(sensors.sessions(df, bucket_seconds=bucket), exp, cols)


@pytest.mark.parametrize("bucket", SLICES)
def test_ewma(case, bucket):
    df, rows = case
    exp = []
    for seq in brute.ordered(rows, "temperature").values():
        s = None
        for r in seq:
            s = r["temperature"] if s is None else 0.3 * r["temperature"] + 0.7 * s
            exp.append({**r, "event_time": r["et"], "s": s})
    cols = ["topic", "partition", "offset", "sensor_id", "event_time", "temperature", "s"]
    assert_same(sensors.ewma(df, bucket_seconds=bucket), exp, cols, tol=1e-3)


@pytest.mark.parametrize("bucket", SLICES)
def test_reporting_gaps(case, bucket):
    df, rows = case
    exp = []
    for sensor, seq in brute.ordered(rows).items():
        times = sorted({r["et"] for r in seq})
        for a, b in zip(times, times[1:]):
            if b - a > 900_000_000:
                exp.append({"sensor_id": sensor, "gap_start": a, "gap_end": b, "gap_s": (b - a) // 1_000_000})
    assert_same(sensors.reporting_gaps(df, bucket_seconds=bucket), exp, ["sensor_id", "gap_start", "gap_end", "gap_s"])


def test_hourly_summary(case):
    df, rows = case
    groups = {}
    for r in rows:
        if r["sensor_id"] is not None and r["et"] is not None:
            groups.setdefault((r["sensor_id"], r["et"] // 3_600_000_000 * 3_600_000_000), []).append(r)
    exp = []
    for (sensor, hour), rs in groups.items():
        t = [r["temperature"] for r in rs if r["temperature"] is not None]
        h = [r["humidity"] for r in rs if r["humidity"] is not None]
        exp.append({"sensor_id": sensor, "hour": hour, "n_readings": len(rs),
                    "t_min": min(t) if t else None, "t_max": max(t) if t else None, "t_avg": brute.mean(t),
                    "h_min": min(h) if h else None, "h_max": max(h) if h else None, "h_avg": brute.mean(h)})
    cols = ["sensor_id", "hour", "n_readings", "t_min", "t_max", "t_avg", "h_min", "h_max", "h_avg"]
    assert_same(sensors.hourly_summary(df), exp, cols)


def test_correlation(case):
    df, rows = case
    import math
    groups = {}
    for r in rows:
        if None not in (r["sensor_id"], r["et"], r["temperature"], r["humidity"]):
            groups.setdefault((r["sensor_id"], r["et"] // 86_400_000_000), []).append(r)
    exp = []
    for (sensor, day), rs in groups.items():
        n = len(rs)
        t = [r["temperature"] for r in rs]
        h = [r["humidity"] for r in rs]
        corr = None
        if n >= 2 and len(set(t)) > 1 and len(set(h)) > 1:
            mt, mh = sum(t) / n, sum(h) / n
            cov = sum((a - mt) * (b - mh) for a, b in zip(t, h))
            corr = cov / math.sqrt(sum((a - mt) ** 2 for a in t) * sum((b - mh) ** 2 for b in h))
        exp.append({"sensor_id": sensor, "day": day, "n": n, "corr": corr})
    assert_same(sensors.daily_correlation(df), exp, ["sensor_id", "day", "n", "corr"], tol=1e-6)


def test_top_sensors(case):
    df, rows = case
    counts = {}
    for r in rows:
        if r["sensor_id"] is not None:
            counts[r["sensor_id"]] = counts.get(r["sensor_id"], 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    exp = [{"rank": i + 1, "sensor_id": s, "n_records": n, "share": n / len(rows)} for i, (s, n) in enumerate(top)]
    assert_same(sensors.top_sensors(df), exp, ["rank", "sensor_id", "n_records", "share"])


@pytest.mark.parametrize("bucket", SLICES)
def test_cusum(case, bucket):
    from roomwatch.operators.cusum import cusum_alarms
    df, rows = case
    exp = []
    for seq in brute.ordered(rows, "temperature").values():
        if len(seq) < 20:
            continue
        mu = sum(r["temperature"] for r in seq[:20]) / 20
        s = 0.0
        for r in seq[20:]:
            s = max(0.0, s + r["temperature"] - mu - 1)
            if s > 10:
                exp.append({**r, "event_time": r["et"], "mu": mu, "s": s})
                s = 0.0
    cols = ["sensor_id", "topic", "partition", "offset", "event_time", "mu", "s"]
    assert_same(cusum_alarms(df, bucket_seconds=bucket), exp, cols)

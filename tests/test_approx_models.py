"""Approximate summaries within their error bounds, the sample's size and
stability, and model quality on held-out data."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomwatch.operators import models
from roomwatch.plans import core, reports
from tests import brute
from tests.compare import rows_of


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute.readings(pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet"))


def test_distinct_keys_within_five_percent(spark, case):
    data_dir, rows = case
    exact = {}
    for r in rows:
        if r["key"] is not None and r["et"] is not None:
            exact.setdefault((r["topic"], r["et"] // 3_600_000_000 * 3_600_000_000), set()).add(brute.unquote(r["key"]))
    got = {(t, h): n for t, h, n in rows_of(reports.approx_distinct_sensors_hourly(spark, data_dir),
                                             ["topic", "hour", "n_keys"])}
    assert set(got) == set(exact)
    ok = sum(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    assert ok >= 0.95 * len(exact) and min(got.values()) >= 1


def _rank_ok(values, v, q, slack):
    s = sorted(values)
    target = math.ceil(q * len(s))
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack * len(s) + 1e-9


def test_temperature_quantiles(spark, case):
    data_dir, rows = case
    groups = {}
    for r in rows:
        if None not in (r["sensor_id"], r["et"], r["temperature"]):
            groups.setdefault((r["sensor_id"], r["et"] // 86_400_000_000), []).append(r["temperature"])
    got = rows_of(reports.approx_temperature_quantiles(spark, data_dir), ["sensor_id", "day", "n", "p50", "p95"])
    assert len(got) == len(groups)
    for sensor, day, n, p50, p95 in got:
        vals = groups[(sensor, day)]
        assert n == len(vals)
        assert _rank_ok(vals, p50, 0.5, 0.01) and _rank_ok(vals, p95, 0.95, 0.01)


def test_arrival_lag_quantiles(spark, case):
    data_dir, rows = case
    lags = {}
    for r in rows:
        if r["et"] is not None:
            lags.setdefault(r["topic"], []).append((r["bt"] - r["et"]) / 1e6)
    for topic, n, p50, p99, p999 in rows_of(reports.approx_arrival_lag_quantiles(spark, data_dir),
                                            ["topic", "n", "p50", "p99", "p999"]):
        vals = lags[topic]
        assert n == len(vals)
        for v, q in [(p50, 0.5), (p99, 0.99), (p999, 0.999)]:
            assert _rank_ok(vals, v, q, 0.001)


def test_heavy_hitters(spark, case):
    data_dir, rows = case
    counts, totals = {}, {}
    for r in rows:
        if r["key"] is not None:
            counts[(r["topic"], r["key"])] = counts.get((r["topic"], r["key"]), 0) + 1
            totals[r["topic"]] = totals.get(r["topic"], 0) + 1
    got = {(t, k): c for t, k, c in rows_of(reports.heavy_hitter_keys(spark, data_dir), ["topic", "key", "est_count"])}
    for (t, k), c in counts.items():
        if "�" in k:
            continue
        if c >= 0.01 * totals[t]:
            assert (t, k) in got and c <= got[(t, k)] <= c + 0.001 * totals[t]
        if c < 0.005 * totals[t]:
            assert (t, k) not in got


def test_sample_size_and_stability(spark, case):
    data_dir, rows = case
    a = reports.reading_sample(spark, data_dir)
    b = reports.reading_sample(spark, data_dir)
    ids_a = set(rows_of(a, ["topic", "partition", "offset"]))
    assert ids_a == set(rows_of(b, ["topic", "partition", "offset"]))
    n = {}
    for r in rows:
        n[r["topic"]] = n.get(r["topic"], 0) + 1
    for topic, total in n.items():
        k = sum(1 for t, _, _ in ids_a if t == topic)
        assert abs(k - 0.01 * total) <= 4 * math.sqrt(total * 0.01 * 0.99) + 1
    decoded = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    for t, p, o, temp in rows_of(a, ["topic", "partition", "offset", "temperature"]):
        assert decoded[(t, p, o)]["temperature"] == temp


def test_forecast_beats_flat_mean_on_held_out_day(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.01")
    readings = core.decoded(spark, data_dir)
    hm = models.hourly_means(readings)
    last_day = hm.agg(F.max("day")).collect()[0][0]
    fc = models.forecast_next_day(readings.where(F.col("event_time") < F.lit(str(last_day)).cast("timestamp")))
    actual = hm.where(F.col("day") == F.lit(last_day)).select(
        "sensor_id", "hour_of_day", F.col("day").alias("forecast_day"), "t_mean")
    j = fc.join(actual, ["sensor_id", "hour_of_day", "forecast_day"])
    flat = hm.where(F.col("day") < F.lit(last_day)).groupBy("sensor_id").agg(F.avg("t_mean").alias("flat"))
    j = j.join(flat, "sensor_id")
    mae = j.agg(F.avg(F.abs(F.col("t_forecast") - F.col("t_mean"))).alias("m"),
                F.avg(F.abs(F.col("flat") - F.col("t_mean"))).alias("f"), F.count(F.lit(1)).alias("n")).collect()[0]
    assert mae["n"] > 0
    assert mae["m"] <= mae["f"] * 1.05, mae


def test_anomaly_scores_flag_error_codes(spark, odd_dir):
    scores = models.anomaly_scores(core.decoded(spark, odd_dir))
    errors = scores.where(F.col("temperature").isin(850, -127) & F.col("score").isNotNull())
    assert errors.count() > 0 and errors.where(~F.col("is_anomaly")).count() == 0
    share = scores.where("is_anomaly").count() / scores.count()
    assert share < 0.2


def test_clusters_cover_every_profiled_sensor(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.01")
    readings = core.decoded(spark, data_dir)
    got = models.cluster_profiles(readings)
    profiled = models.profile_vectors(readings).count()
    assert got.count() == profiled
    assert got.select("k").distinct().count() == 1
    assert got.select("cluster").distinct().count() == got.select("k").first()[0]

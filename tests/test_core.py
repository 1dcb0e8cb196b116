"""Core alerting jobs against plain-Python statements, on the small and the
odd data sets (nulls, repeated records and keys)."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomwatch.plans import core
from tests import brute
from tests.compare import assert_same, rows_of

DATASETS = ["small_dir", "odd_dir"]
NOW = datetime(2030, 1, 1)


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    data_dir = request.getfixturevalue(request.param)
    env = pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet")
    raw_rules = pd.read_parquet(f"{data_dir}/alert_rules.parquet")
    return data_dir, brute.readings(env), brute.typed_rules(raw_rules)


def test_rules_load(spark, case):
    data_dir, _, rules = case
    df = core.rules_load(spark, data_dir)
    cols = ["id", "humidity_min", "humidity_max", "temperature_min", "temperature_max", "code", "message", "usable"]
    assert_same(df, rules, cols)
    assert spark.table("alert_rules_typed").count() == len(rules)


def test_window_averages(spark, case):
    data_dir, rows, _ = case
    cols = ["topic", "window_start", "window_end", "t_avg", "h_avg", "n_readings"]
    assert_same(core.window_averages(spark, data_dir), brute.window_averages(rows), cols)


def test_tumbling_window_averages(spark, case):
    data_dir, rows, _ = case
    cols = ["topic", "window_start", "window_end", "t_avg", "h_avg", "n_readings"]
    assert_same(core.tumbling_window_averages(spark, data_dir), brute.window_averages(rows, 300, 300), cols)


def test_window_rule_alerts(spark, case):
    data_dir, rows, rules = case
    expected = brute.window_alerts(brute.window_averages(rows), rules)
    df = core.window_rule_alerts(spark, data_dir, now=NOW)
    assert_same(df, expected, ["topic", "window_start", "window_end", "t_avg", "h_avg", "code", "message"])
    assert {r[0] for r in rows_of(df, ["alert_time"])} == {int(pd.Timestamp(NOW, tz="UTC").value // 1000)}


def test_window_rule_pairs_count(spark, case):
    data_dir, rows, rules = case
    df = core.window_rule_pairs(spark, data_dir)
    assert df.count() == len(brute.window_averages(rows)) * len(rules)


def test_threshold_alerts(spark, case):
    data_dir, rows, _ = case
    hot = [r for r in rows if r["temperature"] is not None and r["temperature"] > 40]
    wet = [r for r in rows if r["humidity"] is not None and (r["humidity"] < 20 or r["humidity"] > 80)]
    exp_t = [{**r, "incident_timestamp": r["incident_seconds"]} for r in hot]
    exp_h = [{**r, "incident_timestamp": r["incident_seconds"]} for r in wet]
    assert_same(core.temperature_alerts(spark, data_dir),
                exp_t, ["topic", "partition", "offset", "key", "incident_timestamp", "temperature"])
    assert_same(core.humidity_alerts(spark, data_dir),
                exp_h, ["topic", "partition", "offset", "key", "incident_timestamp", "humidity"])
    routed = ([{**r, "out_topic": r["topic"].replace("_building_sensors", "_temperature_alert"),
                "humidity": None} for r in exp_t]
              + [{**r, "out_topic": r["topic"].replace("_building_sensors", "_humidity_alert"),
                  "temperature": None} for r in exp_h])
    assert_same(core.routed_alerts(spark, data_dir), routed,
                ["topic", "partition", "offset", "out_topic", "key", "incident_timestamp", "temperature", "humidity"])


def test_rule_lookup_any_bound(spark, case):
    data_dir, _, rules = case

    def admits(r):
        checks = [(r["humidity_min"], lambda v: v <= 50), (r["humidity_max"], lambda v: v >= 50),
                  (r["temperature_min"], lambda v: v <= 20), (r["temperature_max"], lambda v: v >= 20)]
        return any(v is not None and f(v) for v, f in checks)

    cols = ["id", "humidity_min", "humidity_max", "temperature_min", "temperature_max", "code", "message"]
    assert_same(core.rule_lookup_any_bound(spark, data_dir), [r for r in rules if admits(r)], cols)


def test_readings_encode_round_trip(spark, case):
    data_dir, rows, _ = case
    df = core.readings_encode(spark, data_dir)
    back = df.select(
        "topic", "partition", "offset",
        F.get_json_object(F.concat(F.lit("["), "out_key", F.lit("]")), "$[0]").alias("k"),
        F.get_json_object("value", "$.timestamp").cast("long").alias("ts"),
        F.get_json_object("value", "$.temperature").cast("int").alias("temperature"),
        F.get_json_object("value", "$.humidity").cast("int").alias("humidity"),
        F.get_json_object("value2", "$.temperature").cast("int").alias("t2"),
        F.get_json_object("value2", "$.timestamp").alias("no_ts"))
    expected = [{"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                 "k": brute.unquote(r["key"]), "ts": r["event_second"], "temperature": r["temperature"],
                 "humidity": r["humidity"], "t2": r["temperature"], "no_ts": None}
                for r in rows if r["key"] is None or "�" not in r["key"]]
    got = back.where(F.col("k").isNull() | ~F.col("k").contains("�"))
    assert_same(got, expected, ["topic", "partition", "offset", "k", "ts", "temperature", "humidity", "t2", "no_ts"])


def test_alert_messages_parse_back(spark, case):
    data_dir, rows, rules = case
    expected = brute.window_alerts(brute.window_averages(rows), rules)
    df = core.alert_messages(spark, data_dir, now=NOW)
    assert_same(df, expected, ["window_start", "code", "message"])
    keys = [r[0] for r in rows_of(df, ["key"])]
    assert len(set(keys)) == len(keys)
    assert all(len(k) == 36 and k == k.lower() for k in keys)
    sample = df.select("value").limit(1).collect()
    if sample:
        assert sample[0][0].startswith('{"window":{"start":')


def test_daily_backfill_replaces_only_processed_days(spark, small_dir, scratch):
    from roomwatch.operators.alerts import backfill_days
    readings = core.decoded(spark, small_dir)
    rules = core.typed_rules(spark, small_dir)
    path = f"{scratch}/daily"
    backfill_days(readings, rules, path, now=NOW)
    cols = ["topic", "window_start", "window_end", "t_avg", "h_avg", "code", "message", "alert_date"]
    first = sorted(rows_of(spark.read.parquet(path), cols), key=str)
    days = sorted({r[-1] for r in first})
    assert len(days) >= 2
    picked = [pd.Timestamp(0, unit="D") + pd.Timedelta(days=d) for d in days[:2]]
    backfill_days(readings, rules, path, days=[p.date() for p in picked], now=datetime(2031, 1, 1))
    again = spark.read.parquet(path)
    assert sorted(rows_of(again, cols), key=str) == first
    stamps = {d: t for d, t in rows_of(again.select("alert_date", F.unix_micros("alert_time").alias("t")),
                                       ["alert_date", "t"])}
    later = int(pd.Timestamp("2031-01-01", tz="UTC").value // 1000)
    assert {d for d, t in stamps.items() if t == later} <= set(days[:2])
    assert stamps[days[0]] == later and stamps[days[-1]] != later
    batch = core.window_rule_alerts(spark, small_dir)
    assert again.count() == batch.count()


def test_backfill_empties_days_that_lost_their_alerts(spark, small_dir, scratch):
    from roomwatch.operators.alerts import backfill_days, read_daily_alerts
    readings, rules, path = core.decoded(spark, small_dir), core.typed_rules(spark, small_dir), f"{scratch}/daily"
    backfill_days(readings, rules, path, now=NOW)
    before = {r[0]: r[1] for r in read_daily_alerts(spark, path).groupBy("alert_date").count().collect()}
    day = sorted(before)[1]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        backfill_days(readings, rules, path, days=[])
        backfill_days(readings, rules.limit(0), path, days=[day])
        after = {r[0]: r[1] for r in read_daily_alerts(spark, path).groupBy("alert_date").count().collect()}
        assert after == {d: n for d, n in before.items() if d != day}
        backfill_days(readings, rules, path, days=[day])
        again = {r[0]: r[1] for r in read_daily_alerts(spark, path).groupBy("alert_date").count().collect()}
        assert again == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_alert_messages_are_stamped_in_utc(spark):
    row = spark.sql("select timestamp_seconds(0) window_start, timestamp_seconds(60) window_end, 1D t_avg, 2D h_avg, 3 code, "
                    "'m' message, timestamp_seconds(3600) alert_time")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert '"timestamp":"1970-01-01 01:00:00.000000"' in core.window_alert_message(row).collect()[0].value
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

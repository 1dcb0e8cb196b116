"""Streaming jobs: final tables equal the batch results, across several
micro-batches and across a stop and restart."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomwatch import service
from roomwatch.operators import rules as rule_ops
from roomwatch.operators.readings import READING_COLUMNS
from roomwatch.plans import core, reports, streams
from roomwatch.sources import tables
from roomwatch.sources.schemas import RULE_TEXT_SCHEMA
from roomwatch.streaming import jobs, sinks
from roomwatch.streaming.sources import read_envelope_files, replay_by_arrival
from tests import brute
from tests.compare import assert_same, rows_of


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def newest_event(spark, data_dir):
    """Greatest event time in epoch microseconds (it may lie past year 9999)."""
    return core.decoded(spark, data_dir).agg(F.max(F.unix_micros("event_time"))).collect()[0][0]


def test_window_alerts_stream_equals_batch_up_to_watermark(spark, data_dir):
    got = streams.window_rule_alerts_stream(spark, data_dir)
    w = newest_event(spark, data_dir)
    batch = core.window_rule_alerts(spark, data_dir)
    expected = batch.where(F.unix_micros("window_end") <= F.lit(w - 10_000_000))
    cols = ["topic", "window_start", "window_end", "t_avg", "h_avg", "code", "message"]
    exp_rows = [dict(zip(cols, r)) for r in rows_of(expected, cols)]
    assert_same(got, exp_rows, cols)


def test_threshold_routing_stream_equals_batch(spark, data_dir):
    got = streams.threshold_alert_routing_stream(spark, data_dir)
    cols = ["topic", "partition", "offset", "out_topic", "key", "incident_timestamp", "temperature", "humidity"]
    exp = [dict(zip(cols, r)) for r in rows_of(core.routed_alerts(spark, data_dir), cols)]
    assert_same(got, exp, cols)
    parsed = got.select("incident_timestamp", F.get_json_object("value", "$.incident_timestamp").cast("double")
                        .alias("back"), F.get_json_object("value", "$.timestamp").cast("double").alias("det"),
                        "detected_at")
    for inc, back, det, detected in parsed.collect():
        assert (inc is None and back is None) or abs(inc - back) <= 1e-6 * max(1, abs(inc))
        assert abs(det - detected) < 1e-3


def test_ingest_and_quarantine(spark, data_dir):
    rows = brute.readings(pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet"))
    good = [{**r, "event_time": r["et"], "broker_time": r["bt"], "event_date": r["et"] // 86_400_000_000}
            for r in rows if r["et"] is not None and (r["temperature"] is not None or r["humidity"] is not None)]
    cols = ["topic", "partition", "offset", "sensor_id", "event_time", "temperature", "humidity", "event_date"]
    assert_same(streams.readings_ingest(spark, data_dir), good, cols)
    q = streams.readings_quarantine(spark, data_dir)
    payloads = {(r.topic, r.partition, r.offset): r.payload_class for r in
                reports.classified_readings(spark, data_dir).select("topic", "partition", "offset", "payload_class").collect()}
    kept = {(r["topic"], r["partition"], r["offset"]) for r in good}
    expected = {}
    for r in rows:
        place = r["topic"], r["partition"], r["offset"]
        if place not in kept:
            expected[place] = payloads[place] or ("no_event_time" if r["et"] is None else "no_measure")
    assert {(r.topic, r.partition, r.offset): r.reason for r in q.collect()} == expected and q.count() == len(expected)


def test_ingest_resumes_without_duplicates(spark, data_dir, scratch):
    env = tables.sensor_envelopes(spark, data_dir)
    src = f"{scratch}/src"
    early = env.where(F.col("timestamp") < env.agg(F.percentile_approx("timestamp", 0.5)).collect()[0][0])
    late = env.subtract(early)
    early.write.parquet(src)
    def ingest():
        sinks.drain(jobs.start_ingest(read_envelope_files(spark, src), f"{scratch}/readings", f"{scratch}/quarantine", f"{scratch}/checkpoint"))

    ingest()
    ingest()
    late.write.mode("append").parquet(src)
    ingest()
    landed = spark.read.parquet(f"{scratch}/readings")
    batch = core.readings_decode(spark, data_dir).where(
        F.col("event_time").isNotNull() & (F.col("temperature").isNotNull() | F.col("humidity").isNotNull()))
    assert landed.count() == batch.count()
    assert landed.select("topic", "partition", "offset").distinct().count() == landed.count()


def test_record_dedup_stream(spark, data_dir):
    got = streams.stream_record_dedup(spark, data_dir)
    env = pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet")
    assert got.count() == len(env.drop_duplicates(["topic", "partition", "offset"]))
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()


def test_latest_state_over_many_batches(spark, data_dir, scratch):
    replay_by_arrival(tables.sensor_envelopes(spark, data_dir), f"{scratch}/replay", 5,
                      lambda feed: sinks.drain(jobs.start_latest_state(feed, f"{scratch}/state", f"{scratch}/ck")))
    got = sinks.read_keyed_table(spark, f"{scratch}/state", jobs.LATEST_STATE_KEYS)
    rows = brute.readings(pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet"))
    best = {}
    for r in rows:
        if r["sensor_id"] is None or r["et"] is None or (r["temperature"] is None and r["humidity"] is None):
            continue
        rank = (r["et"], r["bt"], r["topic"], r["partition"], r["offset"])
        b = best.setdefault(r["sensor_id"], [rank, r, 0])
        b[2] += 1
        if rank > b[0]:
            b[0], b[1] = rank, r
    exp = [{**v[1], "event_time": v[1]["et"], "n_readings": v[2]} for v in best.values()]
    assert_same(got, exp, ["sensor_id", "event_time", "temperature", "humidity", "topic", "partition", "offset",
                           "n_readings"])


def test_window_alert_state_over_many_batches(spark, data_dir, scratch):
    rules = core.typed_rules(spark, data_dir).checkpoint()
    replay_by_arrival(tables.sensor_envelopes(spark, data_dir), f"{scratch}/replay", 4,
                      lambda feed: sinks.drain(jobs.start_window_alert_state(feed, rules, f"{scratch}/state", f"{scratch}/ck")))
    got = sinks.read_keyed_table(spark, f"{scratch}/state", jobs.WINDOW_ALERT_KEYS)
    rows = brute.readings(pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet"))
    alerts = brute.window_alerts(brute.window_averages(rows),
                                 brute.typed_rules(pd.read_parquet(f"{data_dir}/alert_rules.parquet")))
    keyed = {}
    for a in alerts:
        if a["rule_id"] is None or a["code"] is None:
            continue
        k = (a["topic"], a["window_start"], a["rule_id"], a["code"], a["measure"])
        if k not in keyed or (a["message"] is not None and (keyed[k]["message"] is None
                                                           or a["message"] < keyed[k]["message"])):
            keyed[k] = a
    cols = ["topic", "window_start", "rule_id", "code", "measure", "window_end", "t_avg", "h_avg", "message"]
    assert_same(got, list(keyed.values()), cols)


def test_final_window_alerts_stream_equals_batch(spark, data_dir):
    cols = ["topic", "window_start", "code", "window_end", "t_avg", "h_avg", "message", "n_emissions",
            "first_broker_time"]
    exp = [dict(zip(cols, r)) for r in rows_of(reports.final_window_alerts(spark, data_dir), cols)]
    assert_same(streams.stream_final_window_alerts(spark, data_dir), exp, cols)


def test_threshold_dedup_stream_equals_batch(spark, data_dir):
    cols = ["topic", "key", "incident_at", "measure", "value"]
    exp = [dict(zip(cols, r)) for r in rows_of(reports.threshold_alert_dedup(spark, data_dir), cols)]
    assert_same(streams.stream_threshold_alert_dedup(spark, data_dir), exp, cols)


def test_hourly_summary_and_sessions_streams(spark, data_dir):
    w = newest_event(spark, data_dir)
    cols = ["sensor_id", "hour", "n_readings", "t_min", "t_max", "t_avg", "h_min", "h_max", "h_avg"]
    batch = reports.hourly_sensor_summary(spark, data_dir).where(
        F.unix_micros("hour") + 3_600_000_000 <= F.lit(w - 600_000_000))
    exp = [dict(zip(cols, r)) for r in rows_of(batch, cols)]
    assert_same(streams.stream_hourly_sensor_summary(spark, data_dir), exp, cols)
    cols = ["sensor_id", "session_start", "session_end", "n_readings", "t_avg"]
    batch = reports.sensor_sessions(spark, data_dir).where(F.unix_micros("session_end") <= F.lit(w - 10_000_000))
    exp = [dict(zip(cols, r)) for r in rows_of(batch, cols)]
    assert_same(streams.stream_sensor_sessions(spark, data_dir), exp, cols)


def test_alert_counts_and_rule_stream(spark, data_dir):
    routed = core.routed_alerts(spark, data_dir).groupBy("out_topic").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.max("incident_timestamp").alias("last_incident"))
    cols = ["out_topic", "n_alerts", "last_incident"]
    assert_same(streams.stream_alert_counts_running(spark, data_dir), [dict(zip(cols, r)) for r in rows_of(routed, cols)],
                cols)
    cols = ["id", "humidity_min", "humidity_max", "temperature_min", "temperature_max", "code", "message"]
    exp = [dict(zip(cols, r)) for r in rows_of(core.typed_rules(spark, data_dir), cols)]
    assert_same(streams.rule_stream_scan(spark, data_dir), exp, cols)


def test_rule_stream_reads_a_folder_of_rule_files(spark, scratch):
    text = [(str(i), "0", "55", "-999", "-999", str(200 + i), "dry") for i in range(3)]
    for row in text:
        spark.createDataFrame([row], RULE_TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/alert_rules.parquet")
    found = streams.rule_stream_scan(spark, scratch)
    assert sorted((r.id, r.humidity_max, r.code) for r in found.collect()) == [(i, 55.0, 200 + i) for i in range(3)]


def test_silent_sensor_alerts(spark, data_dir):
    got = streams.stream_silent_sensor_alerts(spark, data_dir)
    bad = got.where(F.col("silent_since") != F.col("last_event_time") + F.make_interval(mins=F.lit(10)))
    assert bad.count() == 0
    assert got.where(F.col("last_event_time") < F.col("reporting_since")).count() == 0


def test_keyed_table_survives_a_write_that_stops_half_way(spark, scratch):
    path = f"{scratch}/table"

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "k int, v int")

    def content():
        return {r.k: r.v for r in sinks.read_keyed_table(spark, path, ["k"]).collect()}

    sinks.replace_groups(rows((1, 1), (2, 1), (3, 1), (None, 1)), path, ["k"], 0)
    with pytest.raises(Exception, match="stopped half-way"):
        stops = F.when(F.col("k") == 5, F.raise_error(F.lit("stopped half-way"))).otherwise(99).cast("int")
        sinks.replace_groups(rows((1, 99), (5, 99)).repartition(2, "k").withColumn("v", stops), path, ["k"], 1)
    assert content() == {1: 1, 2: 1, 3: 1, None: 1}
    for _ in range(2):  # the replay, and a replay of the replay
        sinks.replace_groups(rows((2, 2), (None, 2)), path, ["k"], 1, touched_groups=rows((2, 0), (3, 0), (None, 0)))
        assert content() == {1: 1, 2: 2, None: 2}


# Made-up records: two sensors that are too hot in every second minute, one of them with a wrong clock once.
START = 1_774_300_000


def made_up_records(spark):
    rows = []
    for i in range(240):
        event = START + 5 * i + (10**8 if i == 37 else 0)
        hot = 45 if i // 12 % 2 else 20
        value = "not a reading" if i == 50 else f'{{"id": {i % 2}, "timestamp": {event}, "temperature": {hot}, "humidity": {10 if i % 40 == 0 else 50}}}'
        rows += [(f'"k{i % 2}"'.encode(), value.encode(), "site1_building_sensors", 0, i, START + 5 * i, 0)] * (2 if i % 7 == 0 else 1)
    plain = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp long, timestampType int")
    return plain.withColumn("timestamp", F.timestamp_seconds("timestamp"))


def made_up_rules(spark):
    text = [("1", "-999", "-999", "30", "60", "7", "hot"), ("2", "0", "55", "-999", "-999", "8", "dry")]
    return rule_ops.typed_rules(spark.createDataFrame(text, RULE_TEXT_SCHEMA)).checkpoint()


def content(spark, path, columns):
    return sorted(map(str, spark.read.parquet(path).select(*columns).collect()))


@pytest.mark.parametrize("job", ["window_alerts", "publish", "routing", "record_dedup", "service"])
def test_jobs_resume_after_a_stop(spark, scratch, job):
    records, rules = made_up_records(spark), made_up_rules(spark)
    starts = {
        "window_alerts": lambda feed, out: [jobs.start_window_alerts(feed, rules, f"{out}/t", f"{out}/c", max_ahead=3600)],
        "publish": lambda feed, out: [jobs.start_publish(feed, rules, f"{out}/t", f"{out}/c", max_ahead=3600)],
        "routing": lambda feed, out: [jobs.start_threshold_routing(feed, f"{out}/t", f"{out}/c")],
        "record_dedup": lambda feed, out: [jobs.start_record_dedup(feed, f"{out}/t", f"{out}/c")],
        "service": lambda feed, out: jobs.start_alert_service(feed, rules, out, f"{out}/c"),
    }
    columns = {
        "window_alerts": ["topic", "window_start", "t_avg", "h_avg", "code", "message"],
        "publish": ["out_topic", "window_start", "code"],
        "routing": ["out_topic", "offset", "key", "incident_timestamp", "temperature", "humidity"],
        "record_dedup": ["offset", "value"],
    }

    def run(feed, out):
        for query in starts[job](feed, out):
            sinks.drain(query)

    replay_by_arrival(records, f"{scratch}/parts", 3, lambda feed: run(feed, f"{scratch}/stopped"))
    run(read_envelope_files(spark, f"{scratch}/parts"), f"{scratch}/stopped")
    run(read_envelope_files(spark, f"{scratch}/parts"), f"{scratch}/once")
    if job != "service":
        got, expected = (content(spark, f"{scratch}/{way}/t", columns[job]) for way in ("stopped", "once"))
        assert got == expected and len(got) > 10
        return
    message = ["out_topic", "window_start", "code", "incident_timestamp", "temperature", "humidity"]
    got, expected = (sorted(map(str, streams.sent_alerts(spark, f"{scratch}/{way}").select(*message).collect()))
                     for way in ("stopped", "once"))
    assert got == expected
    sent = streams.sent_alerts(spark, f"{scratch}/once")
    # Half of the readings are hot and every fortieth is dry; the one with the wrong clock is hot too.
    assert sent.where("code is null").groupBy("out_topic").count().sort("out_topic").collect() == [
        ("site1_humidity_alert", 6), ("site1_temperature_alert", 120)]
    assert sent.where("window_start > timestamp_seconds(%d)" % (START + 1200)).isEmpty() and not sent.where("code = 7").isEmpty()
    assert [r.offset for r in spark.read.parquet(f"{scratch}/once/wrong_clocks").collect()] == [37]


def test_incidents_are_forwarded_once_across_a_stop(spark, small_dir, scratch):
    alerts = tables.alert_envelopes(spark, small_dir)
    replay_by_arrival(alerts, f"{scratch}/parts", 3,
                      lambda feed: sinks.drain(jobs.start_threshold_alert_dedup(feed, f"{scratch}/t", f"{scratch}/c")))
    cols = ["topic", "key", "incident_at", "measure", "value"]
    exp = [dict(zip(cols, r)) for r in rows_of(reports.threshold_alert_dedup(spark, small_dir), cols)]
    assert_same(spark.read.parquet(f"{scratch}/t"), exp, cols)


def test_service_command_runs_from_broker_to_broker(spark, scratch, monkeypatch):
    """Files stand in for the broker at both ends."""
    made_up_records(spark).write.parquet(f"{scratch}/feed")
    made_up_rules(spark).drop("usable").coalesce(1).write.option("header", True).csv(f"{scratch}/rules")
    seen = {}

    def read(spark, options):
        seen["source"] = options
        return read_envelope_files(spark, f"{scratch}/feed")

    def send(stream, options, checkpoint, every=None):
        seen["sink"] = options
        return sinks.start_file_sink(stream, f"{scratch}/broker/{checkpoint.rsplit('/', 1)[1]}", checkpoint, every=every)

    monkeypatch.setattr(service.sources, "read_kafka", read)
    monkeypatch.setattr(service.sinks, "start_kafka_sink", send)
    monkeypatch.setenv("BROKER_PASSWORD", "made-up")
    assert service.main(["--brokers", "b1:9092", "--topics", "site1_building_sensors", "--rules", f"{scratch}/rules", "--out", f"{scratch}/out",
                         "--checkpoint", f"{scratch}/c", "--username", "svc", "--max-records", "500", "--watch"]) == 0
    assert seen["source"]["subscribe"] == "site1_building_sensors" and seen["source"]["startingOffsets"] == "earliest"
    assert seen["source"]["maxOffsetsPerTrigger"] == "500" and "made-up" in seen["sink"]["kafka.sasl.jaas.config"]
    assert "topic" not in seen["sink"]
    sent = spark.read.parquet(f"{scratch}/broker/window_alerts", f"{scratch}/broker/reading_alerts")
    assert sent.columns == ["topic", "key", "value"]
    assert {r.topic for r in sent.collect()} == {f"site1_{t}" for t in ("spark_streaming_out", "temperature_alert", "humidity_alert")}


def test_console_prints_every_batch(spark, scratch):
    made_up_records(spark).write.parquet(f"{scratch}/feed")
    stream = read_envelope_files(spark, f"{scratch}/feed").select("topic", "offset")
    query = sinks.start_console(stream, f"{scratch}/c")
    sinks.drain(query)
    assert "Console" in query.recentProgress[0]["sink"]["description"] and query.recentProgress[0]["numInputRows"] > 240


def test_undelivered_alerts(spark, data_dir, scratch):
    due = core.routed_alerts(spark, data_dir).where("incident_timestamp is not null")
    times = core.readings_decode(spark, data_dir).select("topic", "partition", "offset", "broker_time")
    newest = max(df.agg(F.max("timestamp")).first()[0] for df in (tables.sensor_envelopes(spark, data_dir), tables.alert_envelopes(spark, data_dir)))
    sent = {}
    for r in reports.threshold_alerts_decode(spark, data_dir).where("incident_at is not null").collect():
        sent.setdefault((r.topic, r.key), []).append((r.incident_at, r.broker_time))
    expected = []
    for r in due.join(times, ["topic", "partition", "offset"]).collect():
        key = r.key[1:-1] if r.key and len(r.key) > 1 and r.key[0] == r.key[-1] == '"' else r.key
        arrived = any(abs(at - r.incident_timestamp) <= 1e-6 and 0 <= (t - r.broker_time).total_seconds() <= 600
                      for at, t in sent.get((r.out_topic, key), []))
        if not arrived and (newest - r.broker_time).total_seconds() > 600:
            expected.append((r.topic, r.partition, r.offset, r.out_topic))
    assert expected

    def start():
        feeds = [read_envelope_files(spark, tables.table_path(data_dir, t)) for t in (tables.SENSOR_ENVELOPES, tables.ALERT_ENVELOPES)]
        return jobs.start_undelivered_alerts(*feeds, f"{scratch}/t", f"{scratch}/c")

    for _ in range(2):  # a restart reports nothing twice
        sinks.drain(start())
        got = spark.read.parquet(f"{scratch}/t").select("topic", "partition", "offset", "out_topic").collect()
        assert sorted(map(tuple, got)) == sorted(expected)


def test_alerts_of_a_busy_sensor_wait_apart(spark, scratch):
    """Made-up records of one sensor that is too hot every second; one alert was sent, its time rounded to just below a full second."""
    def feed(name, rows):
        table = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp long, timestampType int")
        table.withColumn("timestamp", F.timestamp_seconds("timestamp")).write.parquet(f"{scratch}/{name}")
        return read_envelope_files(spark, f"{scratch}/{name}")

    seconds = range(START, START + 1000)
    readings = feed("readings", [(b'"k"', f'{{"id": 1, "timestamp": {t}, "temperature": 45, "humidity": 50}}'.encode(),
                                  "site1_building_sensors", 0, t, t, 0) for t in seconds])
    sent = feed("sent", [(b'"k"', f'{{"incident_timestamp": {START + 4}.9999995, "temperature": 45}}'.encode(), "site1_temperature_alert", 0, 0, START + 9, 0)])
    sinks.drain(jobs.start_undelivered_alerts(readings, sent, f"{scratch}/t", f"{scratch}/c"))
    lost = {r.offset - START for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert lost == set(range(399)) - {5}
    join = spark.read.format("state-metadata").load(f"{scratch}/c").where("operatorName = 'symmetricHashJoin'").first().operatorId
    waiting = spark.read.format("statestore").option("operatorId", join).option("joinSide", "left").load(f"{scratch}/c")
    assert waiting.count() > 500 and waiting.groupBy("key").count().agg(F.max("count")).first()[0] == 1

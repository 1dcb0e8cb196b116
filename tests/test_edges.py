"""Edge tables: thresholds and rule bands at their bounds, payload oddities,
the rule CSV format, broker options, and the watermark sequence of a stream
in update and append mode."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roomwatch.functions.codec import encode_messages
from roomwatch.operators import alerts, thresholds
from roomwatch.operators.readings import decode_readings
from roomwatch.sources.rules import load_rules, read_rule_stream, read_rules_csv
from roomwatch.sources.schemas import ENVELOPE_SCHEMA
from roomwatch.streaming import jobs, sinks
from roomwatch.streaming.sources import kafka_options, read_envelope_files
from tests.compare import rows_of

# The default rule set plus a made-up fifth rule whose bands can both match.
RULES_CSV = '''id,humidity_min,humidity_max,temperature_min,temperature_max,code,message
1,0,40,-999,-999,101,"It's too dry"
2,60,100,-999,-999,102,"It's too wet"
3,-999,-999,-300,30,103,"It's too cold"
4,-999,-999,40,300,104,"It's too hot"
5,45,55,33,37,105,"Warm and muggy, both"
'''
T0 = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def rules(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("rules") / "alerts_conditions.csv"
    path.write_text(RULES_CSV)
    return read_rules_csv(spark, str(path))


def test_rule_csv_read_and_view(spark, rules):
    got = {r.id: r for r in load_rules(rules, view_name="edge_rules").collect()}
    assert got[1].message == "It's too dry" and got[5].message == "Warm and muggy, both"
    assert got[3].temperature_min == -300.0 and got[1].temperature_min == -999.0
    assert all(r.usable for r in got.values())
    assert spark.sql("SELECT count(*) FROM edge_rules WHERE code > 102").first()[0] == 3


def test_rule_stream_from_csv_folder(spark, tmp_path):
    folder = tmp_path / "rules"
    folder.mkdir()
    (folder / "a.csv").write_text(RULES_CSV)
    stream = read_rule_stream(spark, str(folder))
    q = jobs.start_rule_stream(stream.drop("usable"), str(tmp_path / "out"), str(tmp_path / "ck"))
    sinks.drain(q)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_rule_bands_at_their_bounds(spark, rules):
    cases = [(30, 40, []), (40, 60, []), (29.5, 39.5, [101, 103]), (40.5, 60.5, [102, 104]), (32, 0, []),
             (300, 100, []), (-999, -999, []), (None, 10, [101]), (35, 50, [105, 105])]
    w = spark.createDataFrame([("t", T0 + timedelta(minutes=i), T0 + timedelta(minutes=i, seconds=60),
                                None if t is None else float(t), float(h)) for i, (t, h, _) in enumerate(cases)],
                              "topic string, window_start timestamp, window_end timestamp, t_avg double, h_avg double")
    got = {}
    for ws, code in rows_of(alerts.match_rules(w, rules), ["window_start", "code"]):
        got.setdefault(ws, []).append(code)
    for i, (_, _, codes) in enumerate(cases):
        ws = int((T0 + timedelta(minutes=i) - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        assert sorted(got.get(ws, [])) == codes, (cases[i], got.get(ws))


def test_thresholds_at_their_bounds(spark):
    cases = [(40, 20, set()), (40, 80, set()), (41, 50, {"t"}), (30, 19, {"h"}), (30, 81, {"h"}),
             (45, 85, {"t", "h"}), (None, 10, {"h"})]
    r = spark.createDataFrame([("x_building_sensors", 0, i, "k", 1.5, t, h) for i, (t, h, _) in enumerate(cases)],
                              "topic string, partition int, offset long, key string, incident_seconds double, "
                              "temperature int, humidity int")
    routed = thresholds.route_alerts(r).select("offset", "out_topic").collect()
    got = {}
    for off, topic in routed:
        got.setdefault(off, set()).add("t" if topic.endswith("_temperature_alert") else "h")
    for i, (_, _, exp) in enumerate(cases):
        assert got.get(i, set()) == exp
    assert {t for _, t in routed} <= {"x_temperature_alert", "x_humidity_alert"}


def test_kafka_options_escape_credentials():
    # Made-up credentials for the test.
    opts = kafka_options(["b1:9092", "b2:9092"], "site_building_sensors", username="svc",
                         password='p"a\\ss', max_offsets_per_trigger=5)
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "site_building_sensors" and opts["maxOffsetsPerTrigger"] == "5"
    assert 'password="p\\"a\\\\ss";' in opts["kafka.sasl.jaas.config"]
    sink = kafka_options("b1:9092", "site_spark_streaming_out", subscribe=False)
    assert sink == {"kafka.bootstrap.servers": "b1:9092", "topic": "site_spark_streaming_out"}


def test_encode_messages_round_trip(spark):
    df = spark.createDataFrame([('"k-1"', 1704067200, 41, None), (None, None, None, 10)],
                               "k string, ts long, temperature int, humidity int")
    out = encode_messages(df, "k", [F.col("ts").alias("timestamp"), "temperature", "humidity"]).collect()
    assert json.loads(out[0].key) == '"k-1"' and json.loads(out[0].value) == {"timestamp": 1704067200,
                                                                              "temperature": 41}
    assert out[1].key is None and json.loads(out[1].value) == {"humidity": 10}


def _record(i, second, value):
    payload = {"timestamp": 1704067200 + second, "temperature": value, "humidity": value}
    return (b'"k"', json.dumps(payload).encode(), "t_building_sensors", 0, i, T0, 0)


def test_watermark_sequence(spark, tmp_path):
    """One measure; outputs are window start (seconds after T0): average.

    The readings are made up for the test: six micro-batches that exercise
    partial averages, late drops and per-window lateness.
    """
    batches = [[(5, 45), (20, 45)], [(35, 15)], [(100, 35)], [(130, 35)], [(10, 99), (70, 50)], [(200, 45)]]
    src = tmp_path / "src"
    n = 0
    for b, rows in enumerate(batches):
        recs = []
        for second, value in rows:
            recs.append(_record(n, second, value))
            n += 1
        spark.createDataFrame(recs, ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(src / f"b{b}"))
    # One folder per batch, moved under one source folder in order.
    import os
    import shutil
    flat = tmp_path / "flat"
    flat.mkdir()
    for b in range(len(batches)):
        part = [f for f in os.listdir(src / f"b{b}") if f.endswith(".parquet")][0]
        shutil.copy(src / f"b{b}" / part, flat / f"{b:02d}.parquet")
        os.utime(flat / f"{b:02d}.parquet", (1_000_000 + b, 1_000_000 + b))

    def run(mode):
        seen = {}

        def collect(df, batch_id):
            seen[batch_id] = sorted((int((r.ws - T0).total_seconds()), r.t_avg) for r in
                                    df.select(F.col("window.start").alias("ws"), "t_avg").collect())

        stream = read_envelope_files(spark, str(flat), files_per_trigger=1)
        r = jobs.windowed_readings(stream, "60 seconds", "30 seconds")
        w = r.groupBy("window").agg(F.avg("temperature").alias("t_avg"))
        q = (w.writeStream.outputMode(mode).foreachBatch(collect)
             .option("checkpointLocation", str(tmp_path / f"ck-{mode}")).trigger(availableNow=True).start())
        sinks.drain(q)
        return seen

    update = run("update")
    assert update[0] == [(-30, 45.0), (0, 45.0)]
    assert update[1] == [(0, 35.0), (30, 15.0)]
    assert update[2] == [(60, 35.0), (90, 35.0)]
    assert update[3] == [(90, 35.0), (120, 35.0)]
    assert update[4] == [(60, 42.5)]
    assert update[5] == [(150, 45.0), (180, 45.0)]
    append = run("append")
    emitted = [ws for rows in append.values() for ws, _ in rows]
    assert sorted(emitted) == [-30, 0, 30, 60, 90, 120]
    assert dict(r for rows in append.values() for r in rows) == {-30: 45.0, 0: 35.0, 30: 15.0, 60: 42.5,
                                                                 90: 35.0, 120: 35.0}

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomwatch.functions.codec import parse_reading
from roomwatch.operators.quality import payload_class
from roomwatch.operators.readings import READING_COLUMNS
from roomwatch.plans import core
from tests import brute


def _spark_rows(df):
    pdf = df.toPandas()
    return {(r.topic, r.partition, r.offset): r for r in pdf.itertuples(index=False)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_decode_matches_plain_python(spark, which, request):
    data_dir = request.getfixturevalue(which)
    env = pd.read_parquet(f"{data_dir}/sensor_envelopes.parquet")
    expected = brute.decode_rows(env)
    from pyspark.sql import functions as F
    got = _spark_rows(core.decoded(spark, data_dir).withColumn("event_time", F.unix_seconds("event_time")))
    assert len(got) == len(expected)
    for e in expected:
        g = got[(e["topic"], e["partition"], e["offset"])]
        for col in ["sensor_id", "temperature", "humidity"]:
            gv = getattr(g, col)
            ev = e[col]
            assert (pd.isna(gv) and ev is None) or gv == ev, (col, e, g)
        gt, et = g.event_time, e["event_second"]
        assert (pd.isna(gt) and et is None) or gt == et, (e, g)
        gs, es = g.incident_seconds, e["incident_seconds"]
        assert (pd.isna(gs) and es is None) or gs == es, (e, g)
        if e["key"] is not None and "�" not in e["key"]:
            assert g.key == e["key"]


def test_decode_edge_payloads(spark):
    # Made-up records covering each kind of bad payload.
    rows = [
        (b'"k1"', b'{"id": 1, "timestamp": 1704067200.987654, "temperature": 41, "humidity": 50}'),
        (b'"k2"', b'{"id": 2, "timestamp": "1704067200.5", "temperature": 41.5, "humidity": "41"}'),
        (b'k3', b'{"id": 3000000000, "timestamp": "abc", "temperature": 3000000000, "humidity": 5}'),
        (b'"k4"', b'{"id": 4, "timestamp": 1e18, "temperature": 1, "humidity": 2}'),
        (None, b'not json'),
        (b'"k6"', b'[1]'),
        (b'"k7"', b'{}'),
        (b'"k8"', b''),
        (b'"k9"', None),
        (b'"k10"', b'{"id": 10, "timestamp": 1704067200, "temperature": 30, "humidity": 20'),
        (b'\xff"k11"', b'{"sensor_id": 11, "timestamp": -0.5, "temperature": -127, "humidity": null}'),
        (b'"k12"', b'{"id": 12, "timestamp": 1774330049327, "temperature": true, "humidity": 80}'),
    ]
    # The far-future time is read back as epoch seconds; Python dates stop at year 9999.
    df = spark.createDataFrame(
        [(k, v, "t_building_sensors", 0, i, datetime(2024, 1, 1), 0) for i, (k, v) in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")
    from roomwatch.operators.readings import decode_readings
    from pyspark.sql import functions as F
    decoded = decode_readings(df).withColumn("far", F.unix_seconds("event_time"))
    got = {r.offset: r for r in decoded.withColumn(
        "event_time", F.when(F.col("offset") != 11, F.col("event_time"))).collect()}
    assert got[0].event_time.isoformat() == "2024-01-01T00:00:00"
    assert (got[0].sensor_id, got[0].temperature, got[0].humidity) == (1, 41, 50)
    assert got[1].event_time.isoformat() == "2024-01-01T00:00:00"
    assert (got[1].temperature, got[1].humidity, got[1].sensor_id) == (None, None, 2)
    assert got[1].incident_seconds == 1704067200.5
    assert (got[2].sensor_id, got[2].event_time, got[2].temperature, got[2].humidity) == (None, None, None, 5)
    assert got[2].key == "k3"
    assert got[3].event_time is None and got[3].incident_seconds == 1e18
    for i in (4, 5, 6, 7, 8, 9):
        assert (got[i].sensor_id, got[i].event_time, got[i].temperature, got[i].humidity) == (None,) * 4
    assert got[4].key is None
    assert got[10].key == '�"k11"'
    assert got[10].sensor_id is None and got[10].temperature == -127
    assert got[10].event_time.isoformat() == "1969-12-31T23:59:59"
    assert got[11].far == 1774330049327 and got[11].temperature is None


def test_readings_decode_columns(spark, small_dir):
    df = core.readings_decode(spark, small_dir)
    assert df.columns == READING_COLUMNS
    assert dict(df.dtypes) == {
        "topic": "string", "partition": "int", "offset": "bigint", "key": "string",
        "broker_time": "timestamp", "sensor_id": "int", "event_time": "timestamp",
        "temperature": "int", "humidity": "int"}


def test_text_after_an_early_bracket_is_not_json(spark):
    """Made-up payloads that would close an array around them."""
    bad = ['{"id": 1}] junk', '{"id": 1}]', '{"id": 1}],[{"id": 2}', '{"id": 1}, {"id": 2}', '{"id": 1}]]', "]", "1] 2", '{"id": 1},']
    good = ['{"id": 1, "note": "a ] b"}', '{"id": 1, "more": [1, 2]}', ' {"id": 1}\n', '{"id": 1, "more": [{"a": "]"}]}']
    rows = spark.createDataFrame([(t,) for t in bad + good], "text string").select("text", F.encode("text", "utf-8").alias("value"))
    got = rows.select("text", parse_reading(F.col("value"))["id"].alias("id"), payload_class(F.col("value")).alias("payload")).collect()
    assert {r.text: (r.id, r.payload) for r in got} == {t: (None, "not_json") for t in bad} | {t: (1, None) for t in good}

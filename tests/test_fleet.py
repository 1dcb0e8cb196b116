"""Fleet jobs and clock protection on small tables made for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roomwatch.functions.codec import parse_reading
from roomwatch.operators.quality import payload_class
from roomwatch.plans import fleet
from roomwatch.sources.schemas import ENVELOPE_SCHEMA, RULE_TEXT_SCHEMA
from roomwatch.streaming import jobs, sinks
from roomwatch.streaming.sources import read_envelope_files

START = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


def record(offset, second, key, payload, event=None):
    at = START + dt.timedelta(seconds=second)
    value = {"timestamp": at.timestamp() if event is None else event, **payload}
    return (None if key is None else f'"{key}"'.encode(), json.dumps(value).encode(), "a_building_sensors", 0, offset, at, 0)


def write_feed(spark, folder, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/sensor_envelopes.parquet")


@pytest.mark.parametrize("text,kind,sensor", [
    ('{"id": 1}', None, 1), ("{'id': 1}", "not_json", None), ('{"id": 1} x', "not_json", None),
    ('{"id": 1}{"id": 2}', "not_json", None), ('{"id": 1},{"id": 2}', "not_json", None), ('{"id": NaN}', "not_json", None),
    ('[{"id": 1}]', "not_object", None), ("null", "not_object", None), ("", "not_json", None), (None, "null_value", None)])
def test_payload_class_agrees_with_decode(spark, text, kind, sensor):
    row = spark.createDataFrame([(text,)], "v string").select(F.col("v").cast("binary").alias("v")).select(
        payload_class(F.col("v")).alias("kind"), parse_reading(F.col("v"))["id"].alias("id")).first()
    assert tuple(row) == (kind, sensor)


def test_repeated_field_is_still_an_object(spark):
    row = spark.createDataFrame([('{"id": 1, "id": 1}',)], "v string").select(payload_class(F.col("v").cast("binary"))).first()
    assert row[0] is None


def test_sensor_resolution_and_swaps(spark, scratch):
    write_feed(spark, scratch, [
        record(1, 0, "k1", {"id": 5}), record(2, 60, "k1", {}), record(3, 120, "k2", {"sensor_id": 5, "id": "x"}),
        record(4, 180, "k2", {"id": 5}), record(4, 180, "k2", {"id": 5}), record(5, 90, "k3", {"id": 6}),
        record(6, 95, "k3", {"id": 7}), record(7, 99, "k3", {}), record(8, 99, None, {}),
        record(9, 200, "k9", {"id": 5}, event=START.timestamp() + 9000)])
    found = {r.offset: (r.sensor_id, r.source) for r in fleet.reading_sensor_resolution(spark, scratch).collect()}
    assert found == {1: (5, "id"), 2: (5, "key"), 3: (5, "sensor_id"), 4: (5, "id"), 5: (6, "id"), 6: (7, "id"),
                     7: (None, "none"), 8: (None, "none"), 9: (5, "id")}
    swaps = [(r.sensor_id, r.old_key, r.new_key, r.overlap) for r in fleet.sensor_swap_timeline(spark, scratch).collect()]
    assert swaps == [(5, "k1", "k2", False)]


def test_rooms_compare_neighbours(spark, scratch):
    write_feed(spark, scratch, [record(i, i * 60, f"k{s}", {"id": s, "temperature": t, "humidity": 50})
                                for i, (s, t) in enumerate([(1, 20), (1, 22), (2, 30), (3, 40), (3, 850)])])
    spark.createDataFrame([(1, 1, "r", START), (2, 2, "r", START), (3, 3, "q", START), (4, 3, "r", START), (5, None, "r", START)],
                          "placement_id long, sensor_id long, room string, placed_at timestamp").write.parquet(f"{scratch}/sensor_rooms.parquet")
    found = {r.sensor_id: (r.n_hours, r.own_avg, r.peer_avg) for r in fleet.room_sensor_check(spark, scratch).collect()
             if r.measure == "temperature"}
    assert found == {1: (1, 21.0, 35.0), 2: (1, 30.0, 30.5), 3: (1, 40.0, 25.5)}


def test_rule_change_is_symmetric(spark, scratch):
    write_feed(spark, scratch, [record(i, i * 60, "k", {"id": 1, "temperature": 30 + i, "humidity": 50}) for i in range(6)])
    hot, hotter = ("1", "-999", "-999", "32", "99", "201", "hot"), ("1", "-999", "-999", "34", "99", "201", "hot")
    idle = ("2", "-999", "-999", "90", "99", "202", "never")
    results = []
    for name, (now, then) in {"a": ([hot], [hotter, idle]), "b": ([hotter, idle], [hot])}.items():
        folder = f"{scratch}/{name}"
        write_feed(spark, folder, spark.read.parquet(f"{scratch}/sensor_envelopes.parquet").collect())
        spark.createDataFrame(now, RULE_TEXT_SCHEMA).write.parquet(f"{folder}/alert_rules.parquet")
        spark.createDataFrame(then, RULE_TEXT_SCHEMA).write.parquet(f"{folder}/candidate_rules.parquet")
        results.append({r.code: tuple(r)[1:] for r in fleet.rule_change_preview(spark, folder).collect()})
    forth, back = results
    assert forth[202] == (0, 0, 0, 0, 0) and forth[201][4] > 0 == forth[201][3]
    assert back[201] == tuple(forth[201][i] for i in (1, 0, 2, 4, 3))


def test_one_wrong_clock_does_not_end_a_stream(spark, scratch):
    folder = f"{scratch}/sensor_envelopes.parquet"
    for batch in range(3):
        rows = [record(batch * 10 + i, batch * 3600 + i * 60, "k", {"id": 1, "temperature": 30, "humidity": 50}) for i in range(5)]
        if not batch:
            rows.append(record(99, 5, "k", {"id": 1}, event=START.timestamp() * 1000))
        write_feed(spark, scratch, rows)
    feed = read_envelope_files(spark, folder, files_per_trigger=1)
    sinks.drain(jobs.start_silent_sensors(feed, f"{scratch}/alerts", f"{scratch}/c1"))
    sinks.drain(jobs.start_wrong_clocks(feed, f"{scratch}/wrong", f"{scratch}/c2"))
    assert spark.read.parquet(f"{scratch}/alerts").agg(F.sum("n_readings")).first()[0] == 10
    assert [r.offset for r in spark.read.parquet(f"{scratch}/wrong").select("offset").collect()] == [99]

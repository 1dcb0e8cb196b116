"""Streaming jobs run to completion over a folder of landed tables.

Each job replays a table as a stream, drains it with an available-now
trigger into tables under a fresh folder of the shared checkpoint folder,
and returns the final content of its result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomwatch.operators.rules import typed_rules as type_rules
from roomwatch.plans.core import ALERT_MESSAGE_SCHEMA, JSON_UTC, typed_rules
from roomwatch.session import run_dir
from roomwatch.sources import tables
from roomwatch.sources.schemas import RULE_COLUMNS, RULE_TEXT_SCHEMA
from roomwatch.streaming import compaction, jobs, sinks
from roomwatch.streaming.sources import read_envelope_files, read_parquet_files, replay_by_arrival

# Steps in which a feed is replayed.
REPLAY_PARTS = 10


def _sensor_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_envelope_files(spark, tables.table_path(data_dir, tables.SENSOR_ENVELOPES), files_per_trigger)


def _rules_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rules read once at start: a reliable checkpoint fixes the
    snapshot every micro-batch joins against."""
    return typed_rules(spark, data_dir).checkpoint()


def _replay_alerts(spark: SparkSession, data_dir: str, base: str, start: Callable[..., StreamingQuery]) -> DataFrame:
    """Run a window alert job over the feed as it arrived; wrong clocks go to a side table."""
    rules = _rules_once(spark, data_dir)

    def run(feed: DataFrame) -> None:
        for query in (start(feed, rules, f"{base}/alerts", f"{base}/checkpoint", max_ahead=jobs.MAX_AHEAD_SECONDS),
                      jobs.start_wrong_clocks(feed, f"{base}/wrong-clocks", f"{base}/wrong-clocks-checkpoint")):
            sinks.drain(query)

    replay_by_arrival(tables.sensor_envelopes(spark, data_dir), f"{base}/replay", REPLAY_PARTS, run)
    return spark.read.parquet(f"{base}/alerts")


def window_rule_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-mode window alerts over the whole feed as one backlog."""
    base = run_dir(spark, "window-alerts-stream")
    q = jobs.start_window_alerts(_sensor_stream(spark, data_dir), _rules_once(spark, data_dir),
                                 f"{base}/alerts", f"{base}/checkpoint")
    sinks.drain(q)
    return spark.read.parquet(f"{base}/alerts")


def stream_window_alerts_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-mode window alerts with the feed replayed in arrival order over
    several micro-batches, so the watermark drops late readings."""
    return _replay_alerts(spark, data_dir, run_dir(spark, "window-alerts-late"), jobs.start_window_alerts)


def window_rule_alert_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update-mode window alerts, re-emitted per micro-batch, with batch ids."""
    return _replay_alerts(spark, data_dir, run_dir(spark, "window-alert-updates"), jobs.start_window_alert_updates)


def window_alert_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window alert messages per site topic folder, parsed back for checking."""
    base = run_dir(spark, "window-alert-publish")
    q = jobs.start_publish(_sensor_stream(spark, data_dir), _rules_once(spark, data_dir),
                           f"{base}/messages", f"{base}/checkpoint")
    sinks.drain(q)
    msgs = spark.read.parquet(f"{base}/messages")
    parsed = F.from_json("value", ALERT_MESSAGE_SCHEMA, JSON_UTC)
    return msgs.select("out_topic", "key", "value", parsed["window"]["start"].alias("window_start"),
                       parsed["code"].try_cast("int").alias("code"))


def alert_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that the alerting service sends for the feed: window alerts and per-reading alerts."""
    base = run_dir(spark, "alert-service")
    for query in jobs.start_alert_service(_sensor_stream(spark, data_dir), _rules_once(spark, data_dir), base, f"{base}/checkpoint"):
        sinks.drain(query)
    return sent_alerts(spark, base)


def sent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that an alerting service has written to its folder."""
    message = ["out_topic", "key", "value"]
    by_window = spark.read.parquet(f"{folder}/window_alerts").select(*message, "window_start", "code")
    by_reading = spark.read.parquet(f"{folder}/reading_alerts").select(*message, "incident_timestamp", "temperature", "humidity")
    return by_window.unionByName(by_reading, allowMissingColumns=True)


def threshold_alert_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-reading alerter on a stream: alerts with keyed JSON values in per-topic folders."""
    base = run_dir(spark, "threshold-routing")
    q = jobs.start_threshold_routing(_sensor_stream(spark, data_dir), f"{base}/alerts", f"{base}/checkpoint")
    sinks.drain(q)
    return spark.read.parquet(f"{base}/alerts").select(
        "topic", "partition", "offset", "out_topic", "key", "incident_timestamp", "temperature", "humidity",
        "detected_at", "value")


def _ingest(spark: SparkSession, data_dir: str) -> str:
    base = run_dir(spark, "ingest")
    sinks.drain(jobs.start_ingest(_sensor_stream(spark, data_dir), f"{base}/readings", f"{base}/quarantine", f"{base}/checkpoint"))
    return base


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean readings table landed by the ingest stream, partitioned by event date."""
    return spark.read.parquet(f"{_ingest(spark, data_dir)}/readings").drop("batch_id")


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records the ingest stream set aside, with the first reason that applies."""
    return spark.read.parquet(f"{_ingest(spark, data_dir)}/quarantine").drop("batch_id")


def readings_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of each day before and after the landed readings table is rewritten in few large files."""
    base = _ingest(spark, data_dir)
    return compaction.compact_days(spark, f"{base}/readings", f"{base}/compacted")


def stream_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each broker record once, however often it landed, written by a stream."""
    base = run_dir(spark, "record-dedup")
    sinks.drain(jobs.start_record_dedup(_sensor_stream(spark, data_dir), f"{base}/records", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/records").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def stream_hourly_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-sensor statistics appended once the watermark closes each hour."""
    base = run_dir(spark, "hourly-summary")
    sinks.drain(jobs.start_hourly_summary(_sensor_stream(spark, data_dir), f"{base}/summary", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/summary").drop("date")


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor reporting sessions appended once the watermark closes them."""
    base = run_dir(spark, "sensor-sessions")
    sinks.drain(jobs.start_sensor_sessions(_sensor_stream(spark, data_dir), f"{base}/sessions", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/sessions")


def stream_silent_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for sensors silent for ten minutes, from per-sensor session state."""
    base = run_dir(spark, "silent-sensors")
    feed = _sensor_stream(spark, data_dir)
    sinks.drain(jobs.start_silent_sensors(feed, f"{base}/alerts", f"{base}/checkpoint"))
    sinks.drain(jobs.start_wrong_clocks(feed, f"{base}/wrong-clocks", f"{base}/wrong-clocks-checkpoint"))
    return spark.read.parquet(f"{base}/alerts")


def stream_alert_counts_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-reading alert totals per alert topic, kept in a keyed table."""
    base = run_dir(spark, "alert-counts")
    sinks.drain(jobs.start_alert_counts(_sensor_stream(spark, data_dir), f"{base}/counts", f"{base}/checkpoint"))
    return sinks.read_keyed_table(spark, f"{base}/counts", jobs.ALERT_COUNT_KEYS)


def sensor_latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest usable reading, merged batch by batch into a keyed table."""
    base = run_dir(spark, "latest-state")
    sinks.drain(jobs.start_latest_state(_sensor_stream(spark, data_dir), f"{base}/state", f"{base}/checkpoint"))
    return sinks.read_keyed_table(spark, f"{base}/state", jobs.LATEST_STATE_KEYS).select(
        "sensor_id", "event_time", "temperature", "humidity", "topic", "partition", "offset", "n_readings")


def window_alert_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current window alerts keyed by topic, window, rule and measure, upserted and deleted as averages change."""
    base = run_dir(spark, "window-alert-state")
    sinks.drain(jobs.start_window_alert_state(_sensor_stream(spark, data_dir), _rules_once(spark, data_dir),
                                              f"{base}/state", f"{base}/checkpoint"))
    return sinks.read_keyed_table(spark, f"{base}/state", jobs.WINDOW_ALERT_KEYS).select(
        "topic", "window_start", "rule_id", "code", "measure", "window_end", "t_avg", "h_avg", "message")


def stream_final_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published alert per window and code, kept in a keyed table by a stream."""
    base = run_dir(spark, "final-window-alerts")
    env = read_envelope_files(spark, tables.table_path(data_dir, tables.ALERT_ENVELOPES))
    sinks.drain(jobs.start_final_window_alerts(env, f"{base}/finals", f"{base}/checkpoint"))
    return sinks.read_keyed_table(spark, f"{base}/finals", jobs.FINAL_ALERT_KEYS).select(
        "topic", "window_start", "code", "window_end", "t_avg", "h_avg", "message", "n_emissions",
        "first_broker_time")


def stream_threshold_alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published per-reading incident forwarded once by a stream."""
    base = run_dir(spark, "threshold-dedup")
    env = read_envelope_files(spark, tables.table_path(data_dir, tables.ALERT_ENVELOPES))
    sinks.drain(jobs.start_threshold_alert_dedup(env, f"{base}/incidents", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/incidents").select("topic", "key", "incident_at", "measure", "value")


def undelivered_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings over a limit whose alert never reached its topic, found by a stream over both feeds."""
    base = run_dir(spark, "undelivered-alerts")
    sent = read_envelope_files(spark, tables.table_path(data_dir, tables.ALERT_ENVELOPES))
    sinks.drain(jobs.start_undelivered_alerts(_sensor_stream(spark, data_dir), sent, f"{base}/alerts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/alerts")


def rule_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule files read as a stream, one file per trigger, typed and appended."""
    base = run_dir(spark, "rule-stream")
    raw = read_parquet_files(spark, tables.table_path(data_dir, tables.ALERT_RULES), RULE_TEXT_SCHEMA, files_per_trigger=1)
    sinks.drain(jobs.start_rule_stream(type_rules(raw).select(*RULE_COLUMNS), f"{base}/rules", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/rules")

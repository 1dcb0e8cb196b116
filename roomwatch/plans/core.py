"""Core alerting jobs over a folder of tables.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds ``sensor_envelopes``,
``alert_envelopes`` and ``alert_rules`` as Parquet.  Jobs return a DataFrame
and never collect it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.functions.codec import json_string, unquote
from roomwatch.operators import alerts, rules as rule_ops, thresholds, windows
from roomwatch.operators.readings import READING_COLUMNS, readings
from roomwatch.session import run_dir
from roomwatch.sources import tables
from roomwatch.sources.rules import load_rules
from roomwatch.sources.schemas import RULE_COLUMNS

JSON_UTC = {"timeZone": "UTC"}


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decoded readings, with the helper column ``incident_seconds``."""
    return readings(tables.sensor_envelopes(spark, data_dir))


def typed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule file typed with its declared schema plus the usable flag."""
    return rule_ops.typed_rules(tables.raw_rules(spark, data_dir))


def readings_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: key text, payload fields and whole-second event time."""
    return decoded(spark, data_dir).select(*READING_COLUMNS)


def readings_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings back to producer messages: a JSON key and two value forms.

    ``value`` carries the event time in epoch seconds and both measures;
    ``value2`` only the measures.  Null fields are omitted.
    """
    r = decoded(spark, data_dir)
    return r.select(
        "topic", "partition", "offset",
        json_string(unquote(F.col("key"))).alias("out_key"),
        F.to_json(F.struct(F.unix_seconds("event_time").alias("timestamp"),
                           "temperature", "humidity")).alias("value"),
        F.to_json(F.struct("temperature", "humidity")).alias("value2"))


def rules_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rules with ``usable``; unusable rows go to a quarantine table
    under the shared folder and all rows are registered as a SQL view."""
    typed = typed_rules(spark, data_dir)
    return load_rules(typed, quarantine_path=f"{run_dir(spark, 'rules')}/quarantine")


def window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic averages over 60 s windows sliding every 30 s."""
    return windows.window_averages(decoded(spark, data_dir))


def tumbling_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic averages over 5-minute tumbling windows."""
    return windows.window_averages(decoded(spark, data_dir), size="300 seconds", slide=None)


def window_rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window average paired with every rule row."""
    w = windows.window_averages(decoded(spark, data_dir)).select("topic", "window_start", "t_avg", "h_avg")
    return alerts.rule_pairs(w, typed_rules(spark, data_dir).select(*RULE_COLUMNS))


def window_rule_alerts(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Which topic-minutes were too hot, cold, dry or wet."""
    w = windows.window_averages(decoded(spark, data_dir))
    return alerts.match_rules(w, typed_rules(spark, data_dir), now=now)


def temperature_alerts(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Per-reading alerts for temperatures above 40 degrees."""
    return thresholds.temperature_alerts(decoded(spark, data_dir), now=now)


def humidity_alerts(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Per-reading alerts for humidity below 20 or above 80 percent."""
    return thresholds.humidity_alerts(decoded(spark, data_dir), now=now)


def routed_alerts(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Each reading sent to the temperature topic, the humidity topic, both or neither."""
    return thresholds.route_alerts(decoded(spark, data_dir), now=now)


def rule_lookup_any_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The any-bound spot check at humidity 50 and temperature 20."""
    return rule_ops.lookup_any_bound(typed_rules(spark, data_dir), humidity=50, temperature=20)


def window_alert_message(alerts_df: DataFrame) -> DataFrame:
    """Window alerts as broker messages: a random UUID key and a JSON value
    with window, t_avg, h_avg, code (as text), message and timestamp."""
    value = F.to_json(F.struct(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
        "t_avg", "h_avg", F.col("code").cast("string").alias("code"), "message",
        F.date_format(F.to_utc_timestamp("alert_time", F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("timestamp")), JSON_UTC)
    return alerts_df.select("*", F.expr("uuid()").alias("key"), value.alias("value"))


ALERT_MESSAGE_SCHEMA = ("window struct<start: timestamp, end: timestamp>, t_avg double, h_avg double, "
                        "code string, message string, timestamp string")


def alert_messages(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Batch window alerts as keyed JSON messages, with the parsed-back
    window start, code and message for checking."""
    msgs = window_alert_message(window_rule_alerts(spark, data_dir, now)).select("key", "value")
    parsed = F.from_json("value", ALERT_MESSAGE_SCHEMA, JSON_UTC)
    return msgs.select("key", "value",
                       parsed["window"]["start"].alias("window_start"),
                       parsed["code"].try_cast("int").alias("code"),
                       parsed["message"].alias("message"))

"""Per-reading threshold alerts and their routing to alert topics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomwatch.operators.alerts import run_time

TEMPERATURE_LIMIT = 40
HUMIDITY_LOW = 20
HUMIDITY_HIGH = 80

READING_SUFFIX = "_building_sensors"
TEMPERATURE_SUFFIX = "_temperature_alert"
HUMIDITY_SUFFIX = "_humidity_alert"
WINDOW_ALERT_SUFFIX = "_spark_streaming_out"


def site_of(topic: Column, suffix: str = READING_SUFFIX) -> Column:
    """The site prefix of a topic named ``<site><suffix>``."""
    return F.regexp_replace(topic, f"{suffix}$", "")


def retopic(topic: Column, suffix: str, from_suffix: str = READING_SUFFIX) -> Column:
    """Replace a topic's suffix, e.g. a reading topic to its alert topic."""
    return F.concat(site_of(topic, from_suffix), F.lit(suffix))


def hot(limit: float = TEMPERATURE_LIMIT) -> Column:
    return F.col("temperature") > limit


def out_of_band(low: float = HUMIDITY_LOW, high: float = HUMIDITY_HIGH) -> Column:
    return (F.col("humidity") < low) | (F.col("humidity") > high)


def temperature_alerts(readings: DataFrame, limit: float = TEMPERATURE_LIMIT,
                       now: datetime | None = None) -> DataFrame:
    """Readings strictly above ``limit`` degrees; null raises nothing."""
    return readings.where(hot(limit)).select(
        "topic", "partition", "offset", "key",
        F.col("incident_seconds").alias("incident_timestamp"),
        "temperature", run_time(now).alias("detected_at"))


def humidity_alerts(readings: DataFrame, low: float = HUMIDITY_LOW, high: float = HUMIDITY_HIGH,
                    now: datetime | None = None) -> DataFrame:
    """Readings strictly below ``low`` or above ``high`` percent."""
    return readings.where(out_of_band(low, high)).select(
        "topic", "partition", "offset", "key",
        F.col("incident_seconds").alias("incident_timestamp"),
        "humidity", run_time(now).alias("detected_at"))


def route_alerts(readings: DataFrame, limit: float = TEMPERATURE_LIMIT,
                 low: float = HUMIDITY_LOW, high: float = HUMIDITY_HIGH,
                 now: datetime | None = None, detected_at: Column | None = None,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Route each reading to zero, one or both alert topics in one pass.

    One row per (reading, route) with ``out_topic``; the measure not routed
    is null.  The readings are scanned once: each row becomes an array of its
    routes, which is exploded and filtered, so there is no union of two scans.
    ``carry`` names further columns of the readings to keep.
    """
    routes = F.array(
        F.struct(F.coalesce(hot(limit), F.lit(False)).alias("on"),
                 retopic(F.col("topic"), TEMPERATURE_SUFFIX).alias("out_topic"),
                 F.col("temperature").alias("temperature"),
                 F.lit(None).cast("int").alias("humidity")),
        F.struct(F.coalesce(out_of_band(low, high), F.lit(False)).alias("on"),
                 retopic(F.col("topic"), HUMIDITY_SUFFIX).alias("out_topic"),
                 F.lit(None).cast("int").alias("temperature"),
                 F.col("humidity").alias("humidity")))
    stamp = detected_at if detected_at is not None else run_time(now)
    return (readings.where(hot(limit) | out_of_band(low, high))
            .select("topic", "partition", "offset", "key", "incident_seconds", *carry,
                    F.explode(routes).alias("r"))
            .where("r.on")
            .select("topic", "partition", "offset", F.col("r.out_topic").alias("out_topic"), "key",
                    F.col("incident_seconds").alias("incident_timestamp"),
                    F.col("r.temperature").alias("temperature"),
                    F.col("r.humidity").alias("humidity"),
                    stamp.alias("detected_at"), *carry))


def alert_value(routed: DataFrame) -> Column:
    """The alert message body: detection time, incident time and the measure.

    ``{"timestamp": detected epoch s, "incident_timestamp": s, "<measure>": n}``
    with null fields omitted; the routed measure is the non-null one.
    """
    detected = F.col("detected_at")
    if dict(routed.dtypes).get("detected_at") == "timestamp":
        detected = F.unix_micros(detected) / F.lit(1_000_000.0)
    return F.to_json(F.struct(detected.alias("timestamp"),
                              F.col("incident_timestamp").alias("incident_timestamp"),
                              F.col("temperature").alias("temperature"),
                              F.col("humidity").alias("humidity")))

"""Feed health: redelivery, lost offsets, bad payloads, lateness and volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwatch.functions.codec import json_value_text, parse_object, unquote, utf8_text
from roomwatch.functions.timeutil import seconds_between, utc_date, utc_hour
from roomwatch.operators.readings import RECORD_ID
from roomwatch.sources.schemas import READING_PAYLOAD_SCHEMA

# Offsets per slice when walking a partition's offsets in order.
OFFSET_BUCKET = 1 << 20


def duplicate_records(envelopes: DataFrame) -> DataFrame:
    """Records landed more than once, with their copy count."""
    return (envelopes.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def offset_gaps(envelopes: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of absent offsets inside each topic partition.

    Offsets are walked in order within slices of ``bucket`` offsets, so a
    busy partition is spread over many tasks; the step from one slice's last
    offset to the next non-empty slice's first comes from a per-slice
    summary.  Broker times of the present neighbours bound each gap.
    """
    present = (envelopes.select(*RECORD_ID, F.col("timestamp").alias("t")).dropDuplicates(RECORD_ID)
               .withColumn("_b", F.floor(F.col("offset") / F.lit(bucket))))
    inner = Window.partitionBy("topic", "partition", "_b").orderBy("offset")
    within = present.select("topic", "partition", "offset", "t",
                            F.lead("offset").over(inner).alias("next_offset"),
                            F.lead("t").over(inner).alias("next_t"))
    slices = present.groupBy("topic", "partition", "_b").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.min_by("t", "offset").alias("lo_t"), F.max_by("t", "offset").alias("hi_t"))
    order = Window.partitionBy("topic", "partition").orderBy("_b")
    across = slices.select("topic", "partition", F.col("hi").alias("offset"), F.col("hi_t").alias("t"),
                           F.lead("lo").over(order).alias("next_offset"),
                           F.lead("lo_t").over(order).alias("next_t"))
    steps = within.where(F.col("next_offset").isNotNull()).unionByName(across.where(F.col("next_offset").isNotNull()))
    return (steps.where(F.col("next_offset") > F.col("offset") + 1)
            .select("topic", "partition",
                    (F.col("offset") + 1).alias("gap_start"), (F.col("next_offset") - 1).alias("gap_end"),
                    (F.col("next_offset") - F.col("offset") - 1).alias("n_missing"),
                    F.col("t").alias("before_time"), F.col("next_t").alias("after_time")))


def payload_class(value: Column) -> Column:
    """null_value, not_json, not_object, or null for a JSON object."""
    text = value.cast("string")
    null = F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*null[ \t\r\n]*$")
    return (F.when(value.isNull(), "null_value")
            .when(parse_object(value, READING_PAYLOAD_SCHEMA).isNotNull(), None)
            .when(null | json_value_text(value).isNotNull(), "not_object")
            .otherwise("not_json"))


def malformed_counts(decoded_with_class: DataFrame, future_seconds: int = 300) -> DataFrame:
    """Daily record counts per topic and reason; a record counts under every
    reason that applies.  Field reasons apply to object payloads."""
    obj = F.col("payload_class").isNull()
    reasons = [
        ("null_value", F.col("payload_class") == "null_value"),
        ("not_json", F.col("payload_class") == "not_json"),
        ("not_object", F.col("payload_class") == "not_object"),
        ("no_event_time", obj & F.col("event_time").isNull()),
        ("no_sensor_id", obj & F.col("sensor_id").isNull()),
        ("temperature_null", obj & F.col("temperature").isNull()),
        ("humidity_null", obj & F.col("humidity").isNull()),
        ("future_time", seconds_between(F.col("event_time"), F.col("broker_time")) > future_seconds),
    ]
    flags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in reasons])
    return (decoded_with_class
            .select("topic", utc_date(F.col("broker_time")).alias("day"),
                    F.explode(F.array_compact(flags)).alias("reason"))
            .groupBy("topic", "day", "reason").agg(F.count(F.lit(1)).alias("n_records")))


def lag_stats(readings: DataFrame) -> DataFrame:
    """Arrival delay (broker time minus event time, seconds) per topic and day."""
    lag = seconds_between(F.col("broker_time"), F.col("event_time"))
    return (readings.where(F.col("event_time").isNotNull())
            .groupBy("topic", utc_date(F.col("broker_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(lag).alias("min_lag_s"), F.max(lag).alias("max_lag_s"),
                 F.avg(lag).alias("avg_lag_s"), F.count(F.when(lag > 60, 1)).alias("n_late_60s")))


def out_of_range(readings: DataFrame, t_low: int = -40, t_high: int = 85,
                 h_low: int = 0, h_high: int = 100) -> DataFrame:
    """Readings outside the physical ranges (bounds valid), usually error codes."""
    bad_t = F.coalesce(~F.col("temperature").between(t_low, t_high), F.lit(False))
    bad_h = F.coalesce(~F.col("humidity").between(h_low, h_high), F.lit(False))
    return (readings.where(bad_t | bad_h)
            .select("topic", "partition", "offset", "sensor_id", "event_time", "temperature", "humidity",
                    bad_t.alias("bad_temperature"), bad_h.alias("bad_humidity")))


def key_id_conflicts(readings: DataFrame) -> DataFrame:
    """Keys carrying several sensor ids, and sensor ids sent under several keys."""
    r = readings.where(F.col("key").isNotNull() & F.col("sensor_id").isNotNull()).select(
        unquote(F.col("key")).alias("k"), "sensor_id").checkpoint()
    by_key = (r.groupBy("k").agg(F.countDistinct("sensor_id").alias("n_distinct"),
                                 F.count(F.lit(1)).alias("n_records"))
              .where(F.col("n_distinct") >= 2)
              .select(F.lit("key").alias("kind"), F.col("k").alias("value"), "n_distinct", "n_records"))
    by_id = (r.groupBy("sensor_id").agg(F.countDistinct("k").alias("n_distinct"),
                                        F.count(F.lit(1)).alias("n_records"))
             .where(F.col("n_distinct") >= 2)
             .select(F.lit("sensor").alias("kind"), F.col("sensor_id").cast("string").alias("value"),
                     "n_distinct", "n_records"))
    return by_key.unionByName(by_id)


def partition_volume(envelopes: DataFrame) -> DataFrame:
    """Records, payload bytes and offset range per topic partition and hour."""
    recs = (envelopes.select(*RECORD_ID, "timestamp", F.octet_length("value").alias("nbytes"))
            .dropDuplicates(RECORD_ID))
    return (recs.groupBy("topic", "partition", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.coalesce(F.sum("nbytes"), F.lit(0)).cast("bigint").alias("bytes"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")))


def daily_topic_summary(readings: DataFrame, t_limit: int = 40, h_low: int = 20, h_high: int = 80) -> DataFrame:
    """Per topic and broker day: records, usable readings, sensors and alerts."""
    usable = F.col("event_time").isNotNull() & (F.col("temperature").isNotNull() | F.col("humidity").isNotNull())
    return (readings.groupBy("topic", utc_date(F.col("broker_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(usable, 1)).alias("n_readings"),
                 F.countDistinct("sensor_id").alias("n_sensors"),
                 F.count(F.when(F.col("temperature") > t_limit, 1)).alias("n_temperature_alerts"),
                 F.count(F.when((F.col("humidity") < h_low) | (F.col("humidity") > h_high), 1))
                 .alias("n_humidity_alerts")))


def raw_text(value: Column) -> Column:
    return utf8_text(value)

"""Broker records to typed readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwatch.functions.codec import (event_time_from_seconds, number_text_to_seconds,
                                       parse_reading, unquote, utf8_text)
from roomwatch.sources.schemas import READING_PAYLOAD_SCHEMA

RECORD_ID = ["topic", "partition", "offset"]

READING_COLUMNS = ["topic", "partition", "offset", "key", "broker_time", "sensor_id",
                   "event_time", "temperature", "humidity"]


def decode_readings(envelopes: DataFrame, schema: T.StructType = READING_PAYLOAD_SCHEMA,
                    id_field: str = "id", extra: Sequence[Column] = (), fence: bool = False) -> DataFrame:
    """Decode broker records into typed readings.

    Output columns: topic, partition, offset, key (UTF-8 text, quotes kept),
    broker_time, sensor_id, event_time (whole seconds, UTC), temperature,
    humidity, and ``incident_seconds``: the payload time as epoch seconds with
    its fraction, which per-reading alerts report.

    ``schema`` fixes the payload fields; pass a schema with ``sensor_id`` and
    ``id_field="sensor_id"`` for firmware that names the id that way, or
    double measures to accept fractional readings.  Bad payloads give nulls
    and never fail the job.  ``extra`` columns are computed in the same
    projection, e.g. a payload classification that needs the raw value.

    With ``fence`` the decoded fields come out of a one-row generator.
    Catalyst cannot push a filter on generator output below it, so a later
    filter such as "event_time is not null" (which windowing adds by itself)
    is not rewritten into a second JSON parse ahead of the projection.  Use it
    when filters follow the decode directly, as on streams; in batch the
    deduplicating aggregate already keeps such filters above the parse.
    """
    # Parse once into a struct, then read fields from it.  Catalyst keeps the
    # two projections apart because the parse is referenced several times.
    parsed = envelopes.select(
        "topic", "partition", "offset",
        utf8_text(F.col("key")).alias("key"),
        F.col("timestamp").alias("broker_time"),
        parse_reading(F.col("value"), schema).alias("_p"),
        *extra,
    )
    extra_names = [c for c in parsed.columns if c not in
                   ("topic", "partition", "offset", "key", "broker_time", "_p")]
    seconds = number_text_to_seconds(F.col("_p.timestamp"))
    fields = F.struct(
        F.col("_p")[id_field].alias("sensor_id"),
        event_time_from_seconds(seconds).alias("event_time"),
        F.col("_p.temperature").alias("temperature"),
        F.col("_p.humidity").alias("humidity"),
        seconds.alias("incident_seconds"),
    )
    if not fence:
        return parsed.select("topic", "partition", "offset", "key", "broker_time", *extra_names,
                             fields.alias("_f")).select(
            "topic", "partition", "offset", "key", "broker_time", "_f.*", *extra_names)
    return parsed.select("topic", "partition", "offset", "key", "broker_time", *extra_names,
                         F.inline(F.array(fields))).select(
        "topic", "partition", "offset", "key", "broker_time", "sensor_id", "event_time", "temperature",
        "humidity", "incident_seconds", *extra_names)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies agree in every column, so any copy will do.  The
    aggregate runs partially before the shuffle, which drops most copies
    map-side; decode before calling this so the shuffle carries narrow rows.
    """
    return df.dropDuplicates(RECORD_ID)


def readings(envelopes: DataFrame) -> DataFrame:
    """Decoded readings, one per distinct record."""
    return distinct_records(decode_readings(envelopes))


def with_sensor_key(df: DataFrame) -> DataFrame:
    """Add ``sensor_key``: the key text without its JSON quotes."""
    return df.withColumn("sensor_key", unquote(F.col("key")))

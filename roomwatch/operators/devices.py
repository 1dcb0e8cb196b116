"""Device maintenance from optional payload fields.

Newer firmware adds ``fw`` (version text) and ``battery`` (percent) to each
reading.  They are not part of the alerting payload, so they are parsed here
with their own schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwatch.functions.codec import parse_object
from roomwatch.operators.readings import RECORD_ID, decode_readings

DEVICE_SCHEMA = T.StructType([T.StructField("battery", T.IntegerType()), T.StructField("fw", T.StringType())])


def battery_report(envelopes: DataFrame, low_percent: int = 20) -> DataFrame:
    """Per sensor: latest battery level and firmware, lowest level seen, and
    whether the latest level is below ``low_percent``.

    Only readings carrying a battery value in 0..100 count; "latest" is by
    event time, then broker time and record id.  One partial aggregate per
    sensor; no ordering of the whole feed.
    """
    extra = parse_object(F.col("value"), DEVICE_SCHEMA).alias("_dev")
    r = (decode_readings(envelopes, extra=[extra]).dropDuplicates(RECORD_ID)
         .where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
                & F.col("_dev.battery").between(0, 100)))
    rank = F.struct("event_time", "broker_time", "topic", "partition", "offset")
    latest = F.struct(F.col("event_time"), F.col("_dev.battery").alias("battery"), F.col("_dev.fw").alias("fw"))
    return (r.groupBy("sensor_id")
            .agg(F.max_by(latest, rank).alias("l"), F.min("_dev.battery").alias("min_battery"),
                 F.count(F.lit(1)).alias("n_reports"))
            .select("sensor_id", F.col("l.event_time").alias("last_report"),
                    F.col("l.battery").alias("battery"), F.col("l.fw").alias("firmware"), "min_battery",
                    "n_reports", (F.col("l.battery") < low_percent).alias("low")))

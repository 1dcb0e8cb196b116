"""Jobs about the sensor fleet and its rules: who sent what, from where, and what a new rule file would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwatch.functions.codec import parse_object, unquote
from roomwatch.functions.timeutil import utc_hour
from roomwatch.operators import alerts, rules
from roomwatch.operators.readings import decode_readings, distinct_records
from roomwatch.plans.core import decoded, typed_rules, window_averages
from roomwatch.sources import tables

OTHER_ID = T.StructType([T.StructField("sensor_id", T.IntegerType())])
MAX_AHEAD_SECONDS = 3600


def rule_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per code under the current and a proposed rule file, before the change is made."""
    windows = window_averages(spark, data_dir).checkpoint()
    files = {"current": typed_rules(spark, data_dir),
             "candidate": rules.typed_rules(tables.read_table(spark, data_dir, "candidate_rules"))}
    none = F.lit(0).cast("long")
    raised, codes = [], []
    for name, typed in files.items():
        other = next(n for n in files if n != name)
        raised.append(alerts.match_rules(windows, typed).groupBy("code", "topic", "window_start")
                      .agg(F.count("*").alias(name)).withColumn(other, none))
        codes.append(typed.select("code").distinct())
    both = (raised[0].unionByName(raised[1]).groupBy("code", "topic", "window_start")
            .agg(F.sum("current").alias("current"), F.sum("candidate").alias("candidate")))
    # Codes that raise nothing still get a row.
    every = codes[0].union(codes[1]).select("code", F.lit(None).cast("string").alias("topic"),
                                            F.lit(None).cast("timestamp").alias("window_start"),
                                            none.alias("current"), none.alias("candidate"))
    now, then = F.col("current") > 0, F.col("candidate") > 0
    return (both.unionByName(every).groupBy("code").agg(
        F.sum("current").alias("n_current"), F.sum("candidate").alias("n_candidate"),
        F.count_if(now & then).alias("n_windows_kept"), F.count_if(~now & then).alias("n_windows_gained"),
        F.count_if(now & ~then).alias("n_windows_lost")))


def sensor_swap_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor id moved from one device key to the next, and whether both were in use at once."""
    ahead = F.unix_seconds("event_time") - F.unix_seconds("broker_time")
    r = decoded(spark, data_dir).where(F.col("key").isNotNull() & F.col("sensor_id").isNotNull() & (ahead <= MAX_AHEAD_SECONDS))
    spans = (r.groupBy("sensor_id", unquote(F.col("key")).alias("new_key"))
             .agg(F.min("event_time").alias("handover_at"), F.max("event_time").alias("last")))
    order = Window.partitionBy("sensor_id").orderBy("handover_at", "last", "new_key")
    return (spans.withColumn("old_key", F.lag("new_key").over(order)).withColumn("old_last_seen", F.lag("last").over(order))
            .where("old_key is not null")
            .select("sensor_id", "old_key", "new_key", "handover_at", "old_last_seen",
                    (F.col("old_last_seen") > F.col("handover_at")).alias("overlap")))


def reading_sensor_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its sensor: as stated, under the other field name, or known from its key."""
    other = parse_object(F.col("value"), OTHER_ID)["sensor_id"].alias("other_id")
    r = distinct_records(decode_readings(tables.sensor_envelopes(spark, data_dir), extra=[other]))
    r = r.select("topic", "partition", "offset", unquote(F.col("key")).alias("key"), F.col("sensor_id").alias("own_id"), "other_id",
                 "event_time", "temperature", "humidity").checkpoint()
    stated = F.coalesce("own_id", "other_id")
    keys = (r.where(F.col("key").isNotNull() & stated.isNotNull()).groupBy("key")
            .agg(F.min(stated).alias("key_id"), F.max(stated).alias("most")).where("key_id = most").drop("most"))
    source = (F.when(F.col("own_id").isNotNull(), "id").when(F.col("other_id").isNotNull(), "sensor_id")
              .when(F.col("key_id").isNotNull(), "key").otherwise("none"))
    return r.join(keys, "key", "left").select(
        "topic", "partition", "offset", "key", F.coalesce(stated, "key_id").alias("sensor_id"), source.alias("source"),
        "event_time", "temperature", "humidity")


def room_sensor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's hourly means beside those of the others in its room: wrong calibration or a wrong room."""
    own = Window.partitionBy("sensor_id").orderBy("placed_at")
    stays = (tables.read_table(spark, data_dir, "sensor_rooms").where("sensor_id is not null and placed_at is not null")
             .groupBy("sensor_id", "placed_at").agg(F.max_by(F.struct("room"), "placement_id")["room"].alias("room"))
             .withColumn("until", F.lead("placed_at").over(own)).where("room is not null"))
    r = decoded(spark, data_dir).where("sensor_id is not null and event_time is not null")
    sound = (F.coalesce(F.col("temperature").between(-40, 85), F.lit(True))
             & F.coalesce(F.col("humidity").between(0, 100), F.lit(True)))
    placed = r.where(sound).join(stays.withColumn("sensor_id", F.col("sensor_id").cast("int")), "sensor_id").where(
        "event_time >= placed_at and (until is null or event_time < until)")
    hours = (placed.select("room", "sensor_id", utc_hour(F.col("event_time")).alias("hour"),
                           F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                              for m in ("temperature", "humidity")))))
             .where("value is not null").groupBy("room", "measure", "hour", "sensor_id").agg(F.avg("value").alias("mean")))
    room = Window.partitionBy("room", "measure", "hour")
    hours = hours.withColumn("n", F.count("*").over(room)).withColumn("total", F.sum("mean").over(room)).where("n > 1")
    return (hours.groupBy("room", "sensor_id", "measure")
            .agg(F.count("*").alias("n_hours"), F.avg("mean").alias("own_avg"),
                 F.avg((F.col("total") - F.col("mean")) / (F.col("n") - 1)).alias("peer_avg")))

"""One-sided CUSUM drift alarms per sensor, computed slice by slice.

For a sensor with at least ``warmup`` readings, mu is the mean of its first
``warmup`` temperatures.  From the next reading on,
``S = max(0, S + x - mu - slack)`` starting at 0; when ``S > threshold`` an
alarm is raised with that S and S resets to 0.

The statistic is sequential, but its dependence on the past fades: S always
lies in [0, threshold] between steps, and the map from one S to the next is
monotone until a reset.  Each time slice of a sensor is run from S = 0 and
from S = threshold side by side.  Once both runs meet before either alarms,
every start in between has met them too; a reading that drives every start
to 0, or every start past the threshold, also ends the dependence.  Only the
rows up to that point (usually a handful) depend on the slice's true
starting value.  A chain over the slices of each sensor, in order, replays
just those prefixes with the true carried S; everything after comes from the
run that started at 0.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwatch.operators import sequences as seq
from roomwatch.operators.sensors import READING_ORDER, SENSOR, ordered_readings

ROW_FIELDS = ["topic", "partition", "offset", "_et", "x"]

ALARM_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.IntegerType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("_et", T.LongType()), T.StructField("mu", T.DoubleType()), T.StructField("s", T.DoubleType()),
])

PREFIX_ROW = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("_et", T.LongType()),
                           T.StructField("x", T.IntegerType())])

SLICE_SCHEMA = T.StructType(ALARM_SCHEMA.fields + [
    T.StructField("kind", T.StringType()), T.StructField("_bucket", T.LongType()),
    T.StructField("coupled", T.BooleanType()), T.StructField("s_out", T.DoubleType()),
    T.StructField("prefix", T.ArrayType(PREFIX_ROW)),
])


def _step(s: float, x: int, mu: float, slack: float, threshold: float):
    s = s + x - mu - slack
    if s < 0:
        s = 0.0
    if s > threshold:
        return 0.0, s
    return s, None


def _slices(slack: float, threshold: float):
    """mapInPandas body over rows sorted by (sensor, slice, position)."""

    def finish(sensor, bucket, mu, rows, cut, bottom_alarms, s_bottom):
        out = [{"sensor_id": sensor, "topic": r[0], "partition": r[1], "offset": r[2], "_et": r[3], "mu": mu,
                "s": s, "kind": "alarm", "_bucket": bucket, "coupled": None, "s_out": None, "prefix": None}
               for i, (r, s) in bottom_alarms if cut is not None and i > cut]
        prefix = rows if cut is None else rows[:cut + 1]
        out.append({"sensor_id": sensor, "topic": None, "partition": None, "offset": None, "_et": None, "mu": mu,
                    "s": None, "kind": "slice", "_bucket": bucket, "coupled": cut is not None, "s_out": s_bottom,
                    "prefix": [dict(zip(ROW_FIELDS, r)) for r in prefix]})
        return out

    def run(batches):
        state = None
        for pdf in batches:
            out = []
            for sensor, bucket, mu, topic, part, off, et, x in zip(
                    pdf["sensor_id"], pdf["_bucket"], pdf["mu"], pdf["topic"], pdf["partition"], pdf["offset"],
                    pdf["_et"], pdf["x"]):
                key = (int(sensor), int(bucket))
                if state is None or state["key"] != key:
                    if state is not None:
                        out += finish(*state["key"], state["mu"], state["rows"], state["cut"], state["alarms"],
                                      state["low"])
                    state = {"key": key, "mu": float(mu), "rows": [], "cut": None, "alarms": [], "low": 0.0,
                             "high": threshold, "high_alarmed": False}
                i = len(state["rows"])
                row = (topic, int(part), int(off), int(et), int(x))
                state["rows"].append(row)
                state["low"], alarm = _step(state["low"], x, mu, slack, threshold)
                if alarm is not None:
                    state["alarms"].append((i, (row, alarm)))
                if state["cut"] is None:
                    all_zero = threshold + x - mu - slack <= 0
                    all_alarm = 0.0 + x - mu - slack > threshold
                    state["high"], high_alarm = _step(state["high"], x, mu, slack, threshold)
                    state["high_alarmed"] = state["high_alarmed"] or high_alarm is not None
                    met = not state["high_alarmed"] and state["high"] == state["low"]
                    if all_zero or all_alarm or met:
                        state["cut"] = i
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in SLICE_SCHEMA.fields])
        if state is not None:
            yield pd.DataFrame(finish(*state["key"], state["mu"], state["rows"], state["cut"], state["alarms"],
                                      state["low"]), columns=[f.name for f in SLICE_SCHEMA.fields])

    return run


def _chain(slack: float, threshold: float):
    """mapInPandas body over slice summaries sorted by (sensor, slice)."""

    def run(batches):
        sensor_now, s = None, 0.0
        for pdf in batches:
            out = []
            for sensor, mu, coupled, s_out, prefix in zip(pdf["sensor_id"], pdf["mu"], pdf["coupled"],
                                                          pdf["s_out"], pdf["prefix"]):
                if sensor != sensor_now:
                    sensor_now, s = sensor, 0.0
                for r in prefix:
                    s, alarm = _step(s, int(r["x"]), float(mu), slack, threshold)
                    if alarm is not None:
                        out.append({"sensor_id": sensor, "topic": r["topic"], "partition": r["partition"],
                                    "offset": r["offset"], "_et": r["_et"], "mu": mu, "s": alarm})
                if coupled:
                    s = float(s_out)
            yield pd.DataFrame(out, columns=[f.name for f in ALARM_SCHEMA.fields])

    return run


def cusum_alarms(readings: DataFrame, warmup: int = 20, slack: float = 1.0, threshold: float = 10.0,
                 bucket_seconds: int = 3600) -> DataFrame:
    """Drift alarms: sensor_id, topic, partition, offset, event_time, mu, s."""
    r = ordered_readings(readings, "temperature", bucket_seconds=bucket_seconds)
    numbered = seq.with_sequence(r, SENSOR, READING_ORDER, "_seq")
    mu = (numbered.groupBy("sensor_id")
          .agg(F.count(F.lit(1)).alias("_cnt"), F.avg(F.when(F.col("_seq") <= warmup, F.col("temperature"))).alias("mu"))
          .where(F.col("_cnt") >= warmup).drop("_cnt"))
    rows = (numbered.where(F.col("_seq") > warmup).join(mu, "sensor_id")
            .select("sensor_id", "_bucket", "_seq", "mu", "topic", "partition", "offset",
                    F.unix_micros("event_time").alias("_et"), F.col("temperature").alias("x")))
    slices = (rows.repartition("sensor_id", "_bucket").sortWithinPartitions("sensor_id", "_bucket", "_seq")
              .drop("_seq").mapInPandas(_slices(slack, threshold), SLICE_SCHEMA)).checkpoint()
    settled = slices.where(F.col("kind") == "alarm").select(*[f.name for f in ALARM_SCHEMA.fields])
    summaries = (slices.where(F.col("kind") == "slice")
                 .select("sensor_id", "_bucket", "mu", "coupled", "s_out", "prefix")
                 .repartition("sensor_id").sortWithinPartitions("sensor_id", "_bucket"))
    replayed = summaries.drop("_bucket").mapInPandas(_chain(slack, threshold), ALARM_SCHEMA)
    return (settled.unionByName(replayed)
            .select("sensor_id", "topic", "partition", "offset", F.timestamp_micros("_et").alias("event_time"),
                    "mu", "s"))

"""Per-sensor analytics: summaries, ordered-sequence measures and sessions.

Readings of a sensor are ordered by event time, then broker time, topic,
partition and offset.  Ordered measures use :mod:`roomwatch.operators.sequences`
so a sensor sending a large share of all records is still spread over many
tasks, one per slice of event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwatch.functions.timeutil import seconds_between, utc_date, utc_hour, utc_hour_of_day
from roomwatch.operators import sequences as seq

SENSOR = ["sensor_id"]
READING_ORDER = ["event_time", "broker_time", "topic", "partition", "offset"]
# Width of the event-time slices that split one sensor's sequence.
BUCKET_SECONDS = 300


def time_bucket(seconds: int = BUCKET_SECONDS):
    return F.floor(F.unix_micros("event_time") / F.lit(seconds * 1_000_000))


SEQUENCE_COLUMNS = ["sensor_id", "event_time", "broker_time", "topic", "partition", "offset",
                    "temperature", "humidity"]


def ordered_readings(readings: DataFrame, *required: str, bucket_seconds: int = BUCKET_SECONDS,
                     materialize: bool = True) -> DataFrame:
    """Readings with a sensor id, event time and the ``required`` columns,
    tagged with their event-time slice.

    The ordered measures read this input in several branches (numbering,
    slice summaries, edge carries).  With ``materialize`` the narrow rows
    are checkpointed once to the session's checkpoint folder, so the source
    is scanned and decoded once per job instead of once per branch.
    """
    cond = F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    keep = [c for c in SEQUENCE_COLUMNS if c in readings.columns]
    narrow = seq.with_bucket(readings.where(cond).select(*keep), time_bucket(bucket_seconds))
    return narrow.checkpoint() if materialize else narrow


def rolling_average(readings: DataFrame, rows: int = 5, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Mean temperature of each reading and up to ``rows - 1`` before it."""
    r = ordered_readings(readings, "temperature", bucket_seconds=bucket_seconds)
    out = seq.with_trailing_mean(r, SENSOR, READING_ORDER, "temperature", rows, "t_avg5", "n_used")
    return out.select("topic", "partition", "offset", "sensor_id", "event_time", "temperature", "t_avg5", "n_used")


def temperature_jumps(readings: DataFrame, min_change: int = 5, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Consecutive readings of a sensor differing by more than ``min_change``."""
    r = ordered_readings(readings, "temperature", bucket_seconds=bucket_seconds)
    p = seq.with_previous(r, SENSOR, READING_ORDER, ["event_time", "temperature"])
    minutes = seconds_between(F.col("event_time"), F.col("prev_event_time")) / 60.0
    delta = F.col("temperature") - F.col("prev_temperature")
    return (p.where(F.col("prev_temperature").isNotNull() & (F.abs(delta) > min_change))
            .select("sensor_id", "event_time", "temperature",
                    F.col("prev_event_time").alias("prev_time"), "prev_temperature",
                    delta.alias("delta"),
                    F.when(minutes != 0, delta / minutes).alias("per_minute")))


def _runs(r: DataFrame, same_as_previous) -> DataFrame:
    p = seq.with_previous(r, SENSOR, READING_ORDER, ["temperature", "humidity"])
    starts = F.col("prev_temperature").isNull() | ~F.coalesce(same_as_previous, F.lit(False))
    return seq.with_run_id(p, SENSOR, READING_ORDER, starts)


def stuck_runs(readings: DataFrame, min_length: int = 10, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of identical temperature and humidity, ``min_length`` or longer."""
    r = ordered_readings(readings, "temperature", "humidity", bucket_seconds=bucket_seconds)
    same = (F.col("temperature") == F.col("prev_temperature")) & (F.col("humidity") == F.col("prev_humidity"))
    runs = _runs(r, same)
    return (runs.groupBy("sensor_id", "run_id")
            .agg(F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end"),
                 F.first("temperature").alias("temperature"), F.first("humidity").alias("humidity"),
                 F.count(F.lit(1)).alias("n_readings"))
            .where(F.col("n_readings") >= min_length)
            .drop("run_id"))


def hot_episodes(readings: DataFrame, limit: int = 40, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive readings of a sensor above ``limit``."""
    r = ordered_readings(readings, "temperature", bucket_seconds=bucket_seconds).withColumn(
        "_hot", F.col("temperature") > limit)
    p = seq.with_previous(r, SENSOR, READING_ORDER, ["_hot"])
    starts = F.col("prev__hot").isNull() | (F.col("_hot") != F.col("prev__hot"))
    runs = seq.with_run_id(p, SENSOR, READING_ORDER, starts)
    return (runs.where("_hot").groupBy("sensor_id", "run_id")
            .agg(F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
                 F.count(F.lit(1)).alias("n_readings"), F.max("temperature").alias("max_temperature"))
            .drop("run_id"))


def sessions(readings: DataFrame, gap_seconds: int = 300, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Reporting sessions: each reading covers ``[t, t + gap)``; overlapping
    or touching spans merge.  A session starts where the time since the
    previous reading exceeds ``gap_seconds``."""
    r = ordered_readings(readings, bucket_seconds=bucket_seconds)
    p = seq.with_previous(r, SENSOR, READING_ORDER, ["event_time"])
    starts = F.col("prev_event_time").isNull() | (
        seconds_between(F.col("event_time"), F.col("prev_event_time")) > gap_seconds)
    runs = seq.with_run_id(p, SENSOR, READING_ORDER, starts)
    return (runs.groupBy("sensor_id", "run_id")
            .agg(F.min("event_time").alias("session_start"),
                 (F.max("event_time") + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                 F.count(F.lit(1)).alias("n_readings"), F.avg("temperature").alias("t_avg"))
            .drop("run_id"))


EWMA_LOCAL_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.IntegerType()), T.StructField("_bucket", T.LongType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("_et", T.LongType()),
    T.StructField("temperature", T.IntegerType()), T.StructField("_i", T.LongType()),
    T.StructField("_local", T.DoubleType()),
])
EWMA_CARRY_SCHEMA = "sensor_id int, _bucket long, carry_in double"


def _smooth_sorted(alpha: float):
    """mapInPandas body: smooth rows sorted by (sensor, slice, order).

    Each (sensor, slice) is smoothed as if it started the sensor's series.
    A slice continuing from the previous Arrow batch is corrected with the
    carry ``(1-a)^i * (s_prev - x_first)``.
    """
    import numpy as np

    decay = 1.0 - alpha

    def run(batches):
        last_key, last_s, last_i = None, 0.0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = ["sensor_id", "_bucket"]
            x = pdf["temperature"].astype("float64")
            smoothed = (x.groupby([pdf["sensor_id"], pdf["_bucket"]], sort=False)
                        .ewm(alpha=alpha, adjust=False).mean())
            local = smoothed.reset_index(level=[0, 1], drop=True).reindex(pdf.index)
            pos = pdf.groupby(keys, sort=False).cumcount().to_numpy() + 1
            out = pdf[["sensor_id", "_bucket", "topic", "partition", "offset", "_et", "temperature"]].copy()
            first = (pdf["sensor_id"].iloc[0], pdf["_bucket"].iloc[0])
            values = local.to_numpy().copy()
            if last_key == first:
                cont = ((pdf["sensor_id"] == first[0]) & (pdf["_bucket"] == first[1])).to_numpy()
                x_first = float(x.iloc[0])
                values[cont] = values[cont] + np.power(decay, pos[cont]) * (last_s - x_first)
                pos = pos.copy()
                pos[cont] = pos[cont] + last_i
            out["_i"] = pos
            out["_local"] = values
            last_key = (pdf["sensor_id"].iloc[-1], pdf["_bucket"].iloc[-1])
            last_s, last_i = float(values[-1]), int(pos[-1])
            yield out

    return run


def _chain_sorted(decay: float):
    """mapInPandas body over slice summaries sorted by (sensor, slice):
    the true last value of each slice is the local one plus the decayed
    carry of the slice before."""

    def run(batches):
        import pandas as pd
        prev_sensor, prev_s = None, None
        for pdf in batches:
            carries = []
            for sensor, last_local, first_x, n in zip(pdf["sensor_id"], pdf["last_local"], pdf["first_x"], pdf["n"]):
                if sensor != prev_sensor:
                    prev_s = None
                carries.append(prev_s)
                prev_s = last_local if prev_s is None else last_local + decay ** n * (prev_s - first_x)
                prev_sensor = sensor
            yield pd.DataFrame({"sensor_id": pdf["sensor_id"], "_bucket": pdf["_bucket"],
                                "carry_in": pd.array(carries, dtype="Float64")})

    return run


def ewma(readings: DataFrame, alpha: float = 0.3, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Exponentially smoothed temperature: ``s = a*x + (1-a)*s_prev``, ``s = x`` first.

    Readings are hash-partitioned by (sensor, slice) and sorted, and each
    partition is smoothed in Arrow batches with pandas, every slice as if it
    started the series.  The true value differs from that local one by
    ``(1-a)^i * (S_prev - x_first)``, where ``S_prev`` is the true last value
    of the previous slice; those carries are chained over the per-slice
    summary (one row per slice) and applied in a final projection.
    """
    decay = 1.0 - alpha
    order = ["sensor_id", "_bucket", "_et", "_bt", "topic", "partition", "offset"]
    # Times travel to pandas as epoch microseconds: pandas timestamps stop
    # at year 2262 and a reading sent in milliseconds lands far beyond it.
    r = (ordered_readings(readings, "temperature", bucket_seconds=bucket_seconds)
         .select("sensor_id", "_bucket", "topic", "partition", "offset", "temperature",
                 F.unix_micros("event_time").alias("_et"), F.unix_micros("broker_time").alias("_bt")))
    local = (r.repartition("sensor_id", "_bucket").sortWithinPartitions(*order)
             .mapInPandas(_smooth_sorted(alpha), EWMA_LOCAL_SCHEMA)).checkpoint()
    summary = local.groupBy("sensor_id", "_bucket").agg(
        F.max_by("_local", "_i").alias("last_local"), F.min_by("temperature", "_i").alias("first_x"),
        F.max("_i").alias("n"))
    carry = (summary.repartition("sensor_id").sortWithinPartitions("sensor_id", "_bucket")
             .mapInPandas(_chain_sorted(decay), EWMA_CARRY_SCHEMA))
    fix = carry.join(summary.select("sensor_id", "_bucket", "first_x"), ["sensor_id", "_bucket"])
    fixed = local.join(fix, ["sensor_id", "_bucket"])
    correction = F.when(F.col("carry_in").isNotNull(),
                        F.pow(F.lit(decay), F.col("_i")) * (F.col("carry_in") - F.col("first_x"))).otherwise(0.0)
    return fixed.select("topic", "partition", "offset", "sensor_id", F.timestamp_micros("_et").alias("event_time"),
                        "temperature", (F.col("_local") + correction).alias("s"))


def reporting_gaps(readings: DataFrame, min_gap_seconds: int = 900,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Consecutive distinct event times of a sensor more than ``min_gap_seconds`` apart."""
    times = ordered_readings(readings.select("sensor_id", "event_time").distinct(),
                             bucket_seconds=bucket_seconds)
    p = seq.with_previous(times, SENSOR, ["event_time"], ["event_time"])
    gap = F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")
    return (p.where(gap > min_gap_seconds)
            .select("sensor_id", F.col("prev_event_time").alias("gap_start"),
                    F.col("event_time").alias("gap_end"), gap.alias("gap_s")))


def stale_sensors(readings: DataFrame, envelopes: DataFrame, silence_seconds: int = 3600) -> DataFrame:
    """Last event and broker time per sensor; stale when the last broker time
    is more than ``silence_seconds`` before the newest broker time of all."""
    newest = envelopes.agg(F.max("timestamp").alias("_t"))
    last = (readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("sensor_id")
            .agg(F.max("event_time").alias("last_event_time"), F.max("broker_time").alias("last_broker_time")))
    return (last.crossJoin(F.broadcast(newest))
            .select("sensor_id", "last_event_time", "last_broker_time",
                    (F.col("last_broker_time") < F.col("_t") - F.make_interval(secs=F.lit(silence_seconds)))
                    .alias("stale")))


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Count, min, max and mean of both measures per sensor and UTC hour."""
    return (readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("sensor_id", utc_hour(F.col("event_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.min("temperature").alias("t_min"), F.max("temperature").alias("t_max"),
                 F.avg("temperature").alias("t_avg"),
                 F.min("humidity").alias("h_min"), F.max("humidity").alias("h_max"),
                 F.avg("humidity").alias("h_avg")))


def daily_profile(readings: DataFrame) -> DataFrame:
    """Mean measures per sensor and hour of day over the whole period."""
    return (readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("sensor_id", utc_hour_of_day(F.col("event_time")).alias("hour_of_day"))
            .agg(F.avg("temperature").alias("t_avg"), F.avg("humidity").alias("h_avg"),
                 F.countDistinct(utc_date(F.col("event_time"))).alias("n_days")))


def daily_correlation(readings: DataFrame) -> DataFrame:
    """Sample Pearson correlation of temperature and humidity per sensor and
    UTC day; null with fewer than two readings or a constant measure.  It is
    covariance over the product of deviations, divided with ``try_divide``
    so a constant measure gives null instead of an ANSI division error."""
    r = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
                       & F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
    return (r.groupBy("sensor_id", utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.try_divide(F.covar_samp("temperature", "humidity"),
                              F.stddev_samp("temperature") * F.stddev_samp("humidity")).alias("_c"),
                 F.min("temperature").alias("_t0"), F.max("temperature").alias("_t1"),
                 F.min("humidity").alias("_h0"), F.max("humidity").alias("_h1"))
            .select("sensor_id", "day", "n",
                    F.when((F.col("n") >= 2) & (F.col("_t0") != F.col("_t1")) & (F.col("_h0") != F.col("_h1")),
                           F.col("_c")).alias("corr")))


def top_sensors(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sensors with the most records and their share of all records.

    Counts are a partial aggregate; the top ``k`` is taken with an ordered
    limit (top-k per partition, then a merge), never a global sort.
    """
    all_counts = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_records")).checkpoint()
    total = all_counts.agg(F.sum("n_records").alias("_total"))
    counts = all_counts.where(F.col("sensor_id").isNotNull())
    top = counts.orderBy(F.desc("n_records"), F.asc("sensor_id")).limit(k)
    rank = Window.orderBy(F.desc("n_records"), F.asc("sensor_id"))
    return (top.crossJoin(F.broadcast(total))
            .select(F.row_number().over(rank).alias("rank"), "sensor_id", "n_records",
                    (F.col("n_records") / F.col("_total")).alias("share")))

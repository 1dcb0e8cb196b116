"""What a 10-second event-time watermark drops.

Arrival order is broker time, then topic, partition and offset.  A reading
is late for a window when the window ended at least ``delay`` before the
greatest event time that arrived before it.  The running maximum over the
whole feed is computed per broker-time slice with a window function and
carried across slices through a per-slice summary, so no single task sees
the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ["broker_time", "topic", "partition", "offset"]
SLICE_SECONDS = 60


def late_pairs(readings: DataFrame, delay_seconds: int = 10, size_seconds: int = 60,
               slide_seconds: int = 30, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """(reading, window) pairs the watermark drops, with ``lateness_s``.

    Keeps the reading columns plus ``window_start`` and ``lateness_s``.  The
    timed readings feed two branches (the in-slice scan and the slice
    summary), so they are checkpointed once to the session's checkpoint
    folder rather than decoded twice.
    """
    r = (readings.where(F.col("event_time").isNotNull())
         .withColumn("_slice", F.floor(F.unix_micros("broker_time") / F.lit(slice_seconds * 1_000_000)))
         .checkpoint())
    before = Window.partitionBy("_slice").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    local = r.withColumn("_m_local", F.max("event_time").over(before))
    slices = r.groupBy("_slice").agg(F.max("event_time").alias("_m_slice"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select("_slice", F.max("_m_slice").over(earlier).alias("_m_carry"))
    with_m = local.join(carry, "_slice").withColumn("_m", F.greatest("_m_local", "_m_carry"))
    et = F.unix_seconds("event_time")
    first_start = (F.floor(et / slide_seconds) * slide_seconds)
    n_windows = size_seconds // slide_seconds
    starts = F.array(*[first_start - k * slide_seconds for k in range(n_windows)])
    mark = F.unix_seconds("_m") - delay_seconds
    return (with_m.where(F.col("_m").isNotNull())
            .select(*readings.columns, "_m", F.explode(starts).alias("_ws"))
            .where(F.col("_ws") + size_seconds <= mark)
            .select(*readings.columns, F.timestamp_seconds("_ws").alias("window_start"),
                    (F.unix_seconds("_m") - et).alias("lateness_s")))


def watermark_loss(readings: DataFrame, late: DataFrame, size: str = "60 seconds",
                   slide: str = "30 seconds") -> DataFrame:
    """Per window with dropped readings: all-reading and kept-reading means."""
    w = F.window("event_time", size, slide)
    sums = (readings.groupBy("topic", w.start.alias("window_start"))
            .agg(F.sum("temperature").alias("ts"), F.count("temperature").alias("tc"),
                 F.sum("humidity").alias("hs"), F.count("humidity").alias("hc")))
    dropped = (late.groupBy("topic", "window_start")
               .agg(F.count(F.lit(1)).alias("n_dropped"),
                    F.sum("temperature").alias("dts"), F.count("temperature").alias("dtc"),
                    F.sum("humidity").alias("dhs"), F.count("humidity").alias("dhc")))
    j = dropped.join(sums, ["topic", "window_start"])

    def mean(s, c):
        return F.when(F.col(c) > 0, F.col(s) / F.col(c))

    def kept(s, c, ds, dc):
        n = F.col(c) - F.col(dc)
        return F.when(n > 0, (F.col(s) - F.coalesce(F.col(ds), F.lit(0))) / n)

    return j.select("topic", "window_start", "n_dropped",
                    mean("ts", "tc").alias("t_avg_all"), kept("ts", "tc", "dts", "dtc").alias("t_avg_kept"),
                    mean("hs", "hc").alias("h_avg_all"), kept("hs", "hc", "dhs", "dhc").alias("h_avg_kept"))

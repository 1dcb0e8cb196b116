"""Event-time window averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE = "60 seconds"
WINDOW_SLIDE = "30 seconds"
WATERMARK_DELAY = "10 seconds"


def window_averages(readings: DataFrame, size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE,
                    by: Sequence[str] = ("topic",), time_col: str = "event_time",
                    window_col: str | None = None) -> DataFrame:
    """Mean temperature and humidity per window and grouping key.

    Windows start at multiples of ``slide`` since the epoch and hold times in
    ``[start, start + size)``; with the defaults a reading lies in exactly two
    windows.  Each mean skips its own nulls; a reading without a time is in no
    window.  Windows without readings give no row.  Spark plans this as a
    partial aggregate before the shuffle, so a hot window costs one partial
    row per input partition.  On a stream, apply the watermark first.
    ``window_col`` names a window column the readings already carry (one row
    per reading and window); then ``size`` and ``slide`` are not used.
    """
    window = F.col(window_col) if window_col else F.window(time_col, size, slide or size)
    return (readings
            .groupBy(*by, window.alias("window"))
            .agg(F.avg("temperature").alias("t_avg"),
                 F.avg("humidity").alias("h_avg"),
                 F.count(F.lit(1)).alias("n_readings"))
            .select(*by,
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "t_avg", "h_avg", "n_readings"))

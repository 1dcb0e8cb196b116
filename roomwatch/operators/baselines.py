"""Robust per-sensor baselines from value histograms.

Temperatures are integers with few distinct values per sensor and day, so a
group is first reduced to a histogram (value, count) with a partial
aggregate.  The iterative three-sigma clipping then runs on histograms,
which stay small however many readings a group holds.  Groups are handed to
pandas many at a time (a hash bucket of groups per call) and clipped
together with vectorised numpy, so the per-call cost is paid per bucket,
not per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwatch.functions.timeutil import utc_date

BASELINE_SCHEMA = ("sensor_id int, day int, baseline double, spread double, n_kept long, "
                   "n_dropped long, rounds int")


def clip_histograms(group: np.ndarray, values: np.ndarray, counts: np.ndarray, sigmas: float = 3.0):
    """Repeated ``sigmas``-sigma clipping of many histograms at once.

    ``group`` numbers the histogram of each (value, count) row, 0..G-1.
    Each round computes every group's mean and population sd over its kept
    rows and drops rows further than ``sigmas`` sd from the mean; a group
    stops when nothing is dropped or its sd is 0.  Returns per group: mean,
    sd, kept count, dropped count and rounds that dropped something.
    """
    n_groups = int(group.max()) + 1 if len(group) else 0
    v = values.astype("float64")
    c = counts.astype("float64")
    keep = np.ones(len(v), dtype=bool)
    active = np.ones(n_groups, dtype=bool)
    rounds = np.zeros(n_groups, dtype=np.int64)
    while True:
        w = np.where(keep, c, 0.0)
        n = np.bincount(group, weights=w, minlength=n_groups)
        m = np.bincount(group, weights=w * v, minlength=n_groups) / n
        var = np.bincount(group, weights=w * (v - m[group]) ** 2, minlength=n_groups) / n
        sd = np.sqrt(np.maximum(var, 0.0))
        drop = keep & active[group] & (sd[group] > 0) & (np.abs(v - m[group]) > sigmas * sd[group])
        dropped_groups = np.bincount(group, weights=drop.astype("float64"), minlength=n_groups) > 0
        if not dropped_groups.any():
            break
        rounds += dropped_groups
        active &= dropped_groups
        keep &= ~drop
    total = np.bincount(group, weights=c, minlength=n_groups)
    kept = np.bincount(group, weights=np.where(keep, c, 0.0), minlength=n_groups)
    return m, sd, kept.astype(np.int64), (total - kept).astype(np.int64), rounds


def clip_histogram(values, counts, sigmas: float = 3.0):
    """One histogram: (mean, sd, kept, dropped, rounds)."""
    m, sd, kept, dropped, rounds = clip_histograms(np.zeros(len(values), dtype=np.int64),
                                                   np.asarray(values), np.asarray(counts), sigmas)
    return float(m[0]), float(sd[0]), int(kept[0]), int(dropped[0]), int(rounds[0])


def robust_daily_baseline(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per (sensor, UTC day): clipped mean and sd, kept and dropped counts.

    A sensor's daily histograms form one group, whose size follows its days, not its readings.
    """
    r = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
                       & F.col("temperature").isNotNull())
    # Days travel to pandas as day numbers: Python dates stop at year 9999.
    hist = (r.groupBy("sensor_id", F.unix_date(utc_date(F.col("event_time"))).alias("day"), "temperature")
            .agg(F.count(F.lit(1)).alias("n")))

    def per_sensor(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = pdf[["sensor_id", "day"]]
        codes, uniques = pd.MultiIndex.from_frame(keys).factorize()
        m, sd, kept, dropped, rounds = clip_histograms(codes.astype(np.int64), pdf["temperature"].to_numpy(),
                                                       pdf["n"].to_numpy(), sigmas)
        return pd.DataFrame({"sensor_id": uniques.get_level_values(0), "day": uniques.get_level_values(1),
                             "baseline": m, "spread": sd, "n_kept": kept, "n_dropped": dropped,
                             "rounds": rounds.astype(np.int32)})

    out = hist.groupBy("sensor_id").applyInPandas(per_sensor, BASELINE_SCHEMA)
    return out.withColumn("day", F.date_from_unix_date("day"))

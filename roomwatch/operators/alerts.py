"""Window averages matched against rule bands."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.operators.broadcast import DEFAULT_BROADCAST_ROWS, checked_broadcast
from roomwatch.operators.rules import MEASURE_BANDS, rule_bands
from roomwatch.sources.schemas import RULE_COLUMNS

# Number of value buckets used when the rule bands are too many to broadcast.
RANGE_JOIN_BUCKETS = 512


def run_time(now: datetime | None = None) -> Column:
    """The alert stamp: ``now`` when given (tests), else the batch time."""
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def stack_averages(windows: DataFrame, value_cols: dict[str, str] | None = None) -> DataFrame:
    """One row per window and measure: ``measure`` and its average ``v``."""
    value_cols = value_cols or {m: avg for m, _, _, avg in MEASURE_BANDS}
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("v"))
                        for m, c in value_cols.items()])
    return windows.withColumn("_m", F.explode(stacked)).select("*", "_m.measure", "_m.v").drop("_m")


def _range_bucketed_join(values: DataFrame, bands: DataFrame) -> DataFrame:
    """Band join without broadcast: bucket the value range by quantiles.

    Values go to one of ``RANGE_JOIN_BUCKETS`` buckets cut at approximate
    quantiles, so buckets hold similar numbers of windows; each band is copied
    to the buckets it overlaps.  The join is then an equi-join on
    (measure, bucket) plus the strict band test, with no hot key.
    """
    probs = [i / RANGE_JOIN_BUCKETS for i in range(1, RANGE_JOIN_BUCKETS)]
    cuts = (values.where(F.col("v").isNotNull()).groupBy("measure")
            .agg(F.percentile_approx("v", probs, 1000).alias("cuts")))

    def bucket_of(x: Column) -> Column:
        return F.size(F.filter(F.col("cuts"), lambda c: c <= x))

    v = values.join(F.broadcast(cuts), "measure").withColumn("bucket", bucket_of(F.col("v"))).drop("cuts")
    b = (bands.join(F.broadcast(cuts), "measure")
         .withColumn("bucket", F.explode(F.sequence(bucket_of(F.col("lo")), bucket_of(F.col("hi")))))
         .drop("cuts"))
    return v.join(b, ["measure", "bucket"]).where((F.col("v") > F.col("lo")) & (F.col("v") < F.col("hi")))


def band_matches(windows: DataFrame, rules: DataFrame,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All (window, rule row, measure) with ``lo < average < hi``.

    Output: the window's columns, the rule's columns (``id`` renamed
    ``rule_id``) and ``measure``.  A rule open on both measures can match
    twice.  Bounds are strict and unrounded; null averages or bounds never
    match.  The rule bands are broadcast when their row count is proven
    small; otherwise a quantile-bucketed equi-join is used.  On a stream the
    rule side is static and the broadcast path is taken.
    """
    bands = rule_bands(rules).withColumnRenamed("id", "rule_id")
    values = stack_averages(windows)
    if windows.isStreaming:
        side, small = F.broadcast(bands), True
    else:
        side, small = checked_broadcast(bands, max_broadcast_rows)
    if small:
        joined = values.join(side, ["measure"]).where((F.col("v") > F.col("lo")) & (F.col("v") < F.col("hi")))
    else:
        joined = _range_bucketed_join(values, bands).drop("bucket")
    return joined.drop("v", "lo", "hi")


def match_rules(windows: DataFrame, rules: DataFrame, now: datetime | None = None,
                by: Sequence[str] = ("topic",),
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Window rule alerts: one row per window, rule row and matching band.

    A rule matching both measures gives two equal rows; repeated rule rows
    repeat their alerts.  ``alert_time`` is ``now`` or the batch time.
    """
    m = band_matches(windows, rules, max_broadcast_rows)
    return m.select(*by, "window_start", "window_end", "t_avg", "h_avg", "code", "message",
                    run_time(now).alias("alert_time"))


def rule_pairs(windows: DataFrame, rules: DataFrame,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every window paired with every rule row, before any band test.

    The output has windows x rules rows by definition.  The rule side is
    broadcast when proven small, so each window partition pairs locally.
    """
    side, small = checked_broadcast(rules, max_broadcast_rows) if not windows.isStreaming \
        else (F.broadcast(rules), True)
    return windows.crossJoin(side)


def rule_coverage(windows: DataFrame, rules: DataFrame,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per rule row: windows matched on each measure and the first window.

    Rule rows are numbered so equal rows stay separate rows; matches are
    counted with a partial aggregate and joined back to every rule row, so
    rules that never fire get zeros.  The numbers are checkpointed, so that both
    sides of the join see the same ones after a retry.
    """
    numbered = rules.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    m = band_matches(windows.select("window_start", "t_avg", "h_avg"),
                     numbered.select("_row", *RULE_COLUMNS), max_broadcast_rows)
    counts = m.groupBy("_row").agg(
        F.count(F.when(F.col("measure") == "temperature", 1)).alias("n_temperature"),
        F.count(F.when(F.col("measure") == "humidity", 1)).alias("n_humidity"),
        F.min("window_start").alias("first_window"))
    return (numbered.join(counts, "_row", "left")
            .select("id", "code", "message",
                    F.coalesce("n_temperature", F.lit(0)).alias("n_temperature"),
                    F.coalesce("n_humidity", F.lit(0)).alias("n_humidity"),
                    "first_window"))


def backfill_days(readings: DataFrame, rules: DataFrame, table_path: str, days=None,
                  now: datetime | None = None) -> None:
    """Recompute window alerts into a table partitioned by ``alert_date``.

    ``days`` (dates) limits the work to those UTC days of window start, and an
    empty list does none; readings are cut to the time span those windows can
    see before any shuffle.  Each processed day's partition is replaced whole through
    dynamic partition overwrite and other days are left alone, so reruns and
    backfills are idempotent.  A named day without alerts gets a row with only its
    date, which replaces the day's earlier rows; ``read_daily_alerts`` leaves it out.
    """
    from roomwatch.functions.timeutil import utc_date
    from roomwatch.operators.windows import window_averages

    if days is not None and not days:
        return
    r = readings
    if days:
        first, last = ((d - date(1970, 1, 1)).days * 86_400 for d in (min(days), max(days)))
        r = r.where((F.col("event_time") >= F.timestamp_seconds(F.lit(first)))
                    & (F.col("event_time") < F.timestamp_seconds(F.lit(last + 86_400 + 60))))
    out = match_rules(window_averages(r), rules, now=now).withColumn("alert_date", utc_date(F.col("window_start")))
    if days:
        named = readings.sparkSession.createDataFrame([(d,) for d in set(days)], "alert_date date")
        out = out.join(F.broadcast(named), "alert_date", "left_semi").checkpoint()
        out = out.unionByName(named.join(out, "alert_date", "left_anti"), allowMissingColumns=True)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("alert_date").parquet(table_path))


def read_daily_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts of a table written by :func:`backfill_days`."""
    return spark.read.parquet(table_path).where(F.col("window_start").isNotNull())

"""Approximate and sampled summaries: mergeable sketches, no global sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwatch.functions.codec import unquote
from roomwatch.functions.timeutil import seconds_between, utc_date, utc_hour
from roomwatch.operators.readings import RECORD_ID


def distinct_keys_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensor keys per topic and event hour (HyperLogLog++)."""
    r = readings.where(F.col("key").isNotNull() & F.col("event_time").isNotNull())
    return (r.groupBy("topic", utc_hour(F.col("event_time")).alias("hour"))
            .agg(F.greatest(F.lit(1), F.approx_count_distinct(unquote(F.col("key")), rsd)).alias("n_keys")))


def daily_temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile temperature per sensor."""
    r = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
                       & F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return (r.groupBy("sensor_id", utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sensor_id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def arrival_lag_quantiles(readings: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate 50th, 99th and 99.9th percentile arrival lag per topic."""
    lag = seconds_between(F.col("broker_time"), F.col("event_time"))
    q = F.percentile_approx(lag, [0.5, 0.99, 0.999], accuracy)
    return (readings.where(F.col("event_time").isNotNull()).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("topic", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"),
                    F.col("q")[2].alias("p999")))


def heavy_hitters(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of their topic's distinct records.

    Counts are exact (a partial aggregate per (topic, key)), so nothing is
    over- or under-stated; the topic totals are one row per topic.
    """
    r = records.where(F.col("key").isNotNull())
    counts = r.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("est_count")).checkpoint()
    totals = counts.groupBy("topic").agg(F.sum("est_count").alias("_n"))
    return (counts.join(totals, "topic")
            .where(F.col("est_count") >= F.lit(share) * F.col("_n"))
            .select("topic", "key", "est_count"))


def sample_records(envelopes: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each record independently with probability ``fraction``.

    The draw is a hash of the record id and ``seed``, so copies of a record
    are kept or dropped together, the sample is the same whatever the
    partitioning, and sampling happens before decoding and deduplication.
    """
    h = F.xxhash64(*[F.col(c) for c in RECORD_ID], F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 52)) / F.lit(float(1 << 52)))
    return envelopes.where(u < fraction)

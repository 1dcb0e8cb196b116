"""Reporting jobs: feed health, per-sensor analytics, published-alert
analysis and rule-file checks.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwatch.functions.codec import unquote
from roomwatch.functions.timeutil import utc_date, utc_hour
from roomwatch.operators import (alerts, approx, baselines, graph, inventory, lateness, published, quality,
                                 rules as rule_ops, sensors, windows)
from roomwatch.operators.readings import READING_COLUMNS, decode_readings, distinct_records
from roomwatch.plans.core import decoded, typed_rules, window_rule_alerts
from roomwatch.sources import tables
from roomwatch.sources.schemas import RULE_COLUMNS

# ---------------------------------------------------------------- feed health


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records landed more than once and their copy counts: how much redelivery there is."""
    return quality.duplicate_records(tables.sensor_envelopes(spark, data_dir).select("topic", "partition", "offset"))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of offsets missing from a topic partition: records that may be lost."""
    return quality.offset_gaps(tables.sensor_envelopes(spark, data_dir))


def classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decoded readings with ``payload_class`` (null for objects)."""
    env = tables.sensor_envelopes(spark, data_dir)
    cls = quality.payload_class(F.col("value")).alias("payload_class")
    return distinct_records(decode_readings(env, extra=[cls]))


def malformed_payload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per topic of unusable or suspicious payloads, by every reason that applies."""
    return quality.malformed_counts(classified_readings(spark, data_dir))


def event_time_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-topic statistics of broker time minus event time: how late readings arrive."""
    return quality.lag_stats(decoded(spark, data_dir))


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with physically impossible measures, usually sensor error codes."""
    return quality.out_of_range(decoded(spark, data_dir))


def key_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying several sensor ids and sensor ids sent under several keys: swapped or cloned devices."""
    return quality.key_id_conflicts(decoded(spark, data_dir))


def partition_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, payload bytes and offset range per topic partition and hour: skewed or stalled partitions."""
    return quality.partition_volume(tables.sensor_envelopes(spark, data_dir))


def daily_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: records, usable readings, distinct sensors and per-reading alert counts."""
    return quality.daily_topic_summary(decoded(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a 10-second watermark drops, per window, with how far behind they were."""
    late = lateness.late_pairs(decoded(spark, data_dir))
    return late.select("topic", "partition", "offset", "event_time", "window_start", "lateness_s")


def watermark_loss_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the watermark changes each affected window's averages by dropping late readings."""
    r = decoded(spark, data_dir).select("topic", "partition", "offset", "broker_time", "event_time",
                                        "temperature", "humidity").checkpoint()
    return lateness.watermark_loss(r, lateness.late_pairs(r))

# ------------------------------------------------------------ sensor analytics


def stale_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's last event and broker time, and whether it has been silent for over an hour."""
    return sensors.stale_sensors(decoded(spark, data_dir), tables.sensor_envelopes(spark, data_dir))


def sensor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than 15 minutes between a sensor's consecutive readings."""
    return sensors.reporting_gaps(decoded(spark, data_dir))


def top_sensors_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sensors sending the most records and their share of the feed."""
    return sensors.top_sensors(decoded(spark, data_dir))


def sensor_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's temperature averaged with up to four readings before it, per sensor."""
    return sensors.rolling_average(decoded(spark, data_dir))


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive readings of a sensor whose temperature differs by more than 5 degrees."""
    return sensors.temperature_jumps(decoded(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of ten or more identical readings from one sensor: a frozen device."""
    return sensors.stuck_runs(decoded(spark, data_dir))


def threshold_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive over-limit readings per sensor, with their peak."""
    return sensors.hot_episodes(decoded(spark, data_dir))


def sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous reporting sessions per sensor (readings less than five minutes apart)."""
    return sensors.sessions(decoded(spark, data_dir))


def ewma_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed temperature per sensor (factor 0.3)."""
    return sensors.ewma(decoded(spark, data_dir))


def humidity_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Pearson correlation of temperature and humidity per sensor."""
    return sensors.daily_correlation(decoded(spark, data_dir))


def sensor_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measures per sensor and hour of day over the whole period: its typical day."""
    return sensors.daily_profile(decoded(spark, data_dir))


def hourly_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-sensor counts, minimum, maximum and mean of both measures."""
    return sensors.hourly_summary(decoded(spark, data_dir))


def robust_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-sensor temperature baseline by repeated three-sigma clipping."""
    return baselines.robust_daily_baseline(decoded(spark, data_dir))


def approx_distinct_sensors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sensor keys per topic and hour (HyperLogLog)."""
    return approx.distinct_keys_hourly(decoded(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile temperature per sensor."""
    return approx.daily_temperature_quantiles(decoded(spark, data_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per topic, for choosing a watermark delay."""
    return approx.arrival_lag_quantiles(decoded(spark, data_dir))


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying at least 1% of a topic's records: the hot keys that skew partitions."""
    return approx.heavy_hitters(decoded(spark, data_dir))


def reading_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A stable 1% sample of readings per topic, for inspection and tests."""
    sampled = approx.sample_records(tables.sensor_envelopes(spark, data_dir), fraction, seed)
    return distinct_records(decode_readings(sampled)).select(*READING_COLUMNS)

# ------------------------------------------------------- windows and rules


def sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window averages of each sensor key, with the window as a column."""
    r = decoded(spark, data_dir).where(F.col("key").isNotNull()).withColumn("key", unquote(F.col("key")))
    return windows.window_averages(r, by=("topic", "key"))


def sensor_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window averages per sensor key."""
    return sensor_windows(spark, data_dir)


def sensor_window_rule_alerts(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Each sensor's sliding-window averages matched against every rule band."""
    m = alerts.match_rules(sensor_windows(spark, data_dir), typed_rules(spark, data_dir), now=now,
                           by=("topic", "key"))
    return m.select("topic", "key", "window_start", "t_avg", "h_avg", "code", "message")


def co_alert_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors linked by alerting in the same topic, window and code."""
    groups = graph.linked_members(sensor_window_rule_alerts(spark, data_dir), ["topic", "window_start", "code"], "key")
    return groups.select("key", F.col("component").alias("group_id"), F.col("size").alias("group_size"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive alerting windows (30 s apart) of one topic and code.

    A (topic, code) sequence has one row per window, so its length follows
    the time span, not the reading volume.
    """
    a = (window_rule_alerts(spark, data_dir).where(F.col("code").isNotNull())
         .select("topic", "code", "window_start", "window_end", "t_avg", "h_avg")
         .dropDuplicates(["topic", "code", "window_start"]))
    w = Window.partitionBy("topic", "code").orderBy("window_start")
    gap = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_start").over(w))
    starts = a.withColumn("_new", F.coalesce(gap != 30, F.lit(True)).cast("int"))
    ep = starts.withColumn("_ep", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (ep.groupBy("topic", "code", "_ep")
            .agg(F.min("window_start").alias("episode_start"), F.max("window_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("n_windows"), F.max("t_avg").alias("peak_t_avg"),
                 F.max("h_avg").alias("peak_h_avg"))
            .drop("_ep"))


def alert_counts_by_code_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window alerts per topic, hour and rule code."""
    return (window_rule_alerts(spark, data_dir)
            .groupBy("topic", utc_hour(F.col("window_start")).alias("hour"), "code")
            .agg(F.count(F.lit(1)).alias("n_alerts"), F.countDistinct("window_start").alias("n_windows")))


def threshold_alert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key daily counts of per-reading temperature and humidity alerts."""
    r = decoded(spark, data_dir).where(F.col("event_time").isNotNull())
    hot = F.col("temperature") > 40
    wet = (F.col("humidity") < 20) | (F.col("humidity") > 80)
    return (r.where(hot | wet)
            .groupBy("key", utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.when(hot, 1)).alias("n_temperature"), F.count(F.when(wet, 1)).alias("n_humidity")))


def rule_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rule row, how many windows it matched on each measure, including rules that never fire."""
    w = windows.window_averages(decoded(spark, data_dir))
    return alerts.rule_coverage(w, typed_rules(spark, data_dir).select(*RULE_COLUMNS))


def rule_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of the raw rule file, so operators can fix it before alerts go wrong."""
    return rule_ops.validation_report(tables.raw_rules(spark, data_dir))


def rule_band_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rules whose bands overlap on one measure, so that one window raises several alerts."""
    return rule_ops.band_overlaps(typed_rules(spark, data_dir))


def top_hot_windows(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hottest windows per topic.  The rank filter lets Spark keep
    only ``k`` rows per topic and partition before the shuffle."""
    w = windows.window_averages(decoded(spark, data_dir)).where(F.col("t_avg").isNotNull())
    order = Window.partitionBy("topic").orderBy(F.desc("t_avg"), F.asc("window_start"))
    return (w.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("topic", "rank", "window_start", "t_avg", "n_readings"))

# --------------------------------------------------------- published alerts


def window_alert_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published window-alert messages decoded into typed rows."""
    return published.window_alert_records(tables.alert_envelopes(spark, data_dir))


def final_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final published alert per topic, window and code, with how often it was emitted."""
    return published.final_window_alerts(window_alert_messages_decode(spark, data_dir))


def threshold_alerts_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published per-reading alerts decoded into typed rows."""
    return published.threshold_alert_records(tables.alert_envelopes(spark, data_dir))


def threshold_alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per published per-reading incident, with redeliveries and restart replays collapsed."""
    return published.dedup_threshold_alerts(threshold_alerts_decode(spark, data_dir))


def alert_detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-topic latency from incident to detection for per-reading alerts."""
    return published.detection_latency(threshold_alerts_decode(spark, data_dir))


def alert_topic_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct records and null-key records per alert topic and hour."""
    return published.topic_hourly_volume(tables.alert_envelopes(spark, data_dir))


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published final window alerts against alerts recomputed from readings: both, missing or unexpected."""
    return published.reconcile(window_rule_alerts(spark, data_dir), final_window_alerts(spark, data_dir))


def threshold_alert_source_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published per-reading incident linked to the readings that caused it."""
    return published.match_sources(threshold_alert_dedup(spark, data_dir), decoded(spark, data_dir))


def alert_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published window alerts whose code or message is no longer in the rule file."""
    return published.rule_drift(final_window_alerts(spark, data_dir), typed_rules(spark, data_dir))


def window_alerts_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window alerts recomputed into a day-partitioned table; every day with
    a window is processed, and rerunning any day replaces only that day."""
    from roomwatch.session import run_dir
    path = f"{run_dir(spark, 'window-alerts-daily')}/alerts"
    alerts.backfill_days(decoded(spark, data_dir), typed_rules(spark, data_dir), path)
    return alerts.read_daily_alerts(spark, path)


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types of each topic's payloads, and since when they occur."""
    return inventory.field_inventory(tables.sensor_envelopes(spark, data_dir))


def cusum_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow upward temperature drift per sensor (one-sided CUSUM with reset)."""
    from roomwatch.operators.cusum import cusum_alarms
    return cusum_alarms(decoded(spark, data_dir))


def sensor_battery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest battery level and firmware per sensor, to plan battery swaps and upgrades."""
    from roomwatch.operators.devices import battery_report
    return battery_report(tables.sensor_envelopes(spark, data_dir))

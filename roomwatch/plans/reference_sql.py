"""Reference SQL (DuckDB dialect) for the deterministic jobs.

Each job's statement lives in ``sql/<job>.sql`` and reads the landed
tables as views named ``sensor_envelopes``, ``alert_envelopes`` and
``alert_rules``.  Shared definitions (``readings``: decoded, one per record;
``typed_rules``; ``numbered_rules``; ``window_avgs``; ``window_matches``)
are prefixed as common table expressions, each with the ones it uses.  The
statements restate what each job returns independently of Spark, so tests
can compare the two.
"""

from __future__ import annotations

from importlib import resources

# Shared definitions, each after the ones it depends on.
SHARED = ("readings", "typed_rules", "numbered_rules", "window_avgs", "window_matches", "window_alert_records",
          "final_alerts", "threshold_records", "bands")

JOBS = [
    "readings_decode", "window_averages", "tumbling_window_averages", "sensor_window_averages",
    "hourly_sensor_summary", "daily_topic_summary", "event_time_lag_stats", "out_of_range_readings",
    "top_sensors_by_volume", "duplicate_record_report", "offset_gap_report", "partition_hourly_volume",
    "rules_load", "rule_lookup_any_bound", "stale_sensors", "sensor_rolling_average", "temperature_jumps",
    "stuck_sensor_runs", "threshold_alert_episodes", "sensor_sessions", "sensor_reporting_gaps", "late_readings",
    "alert_topic_hourly_volume", "key_id_conflicts", "window_rule_pairs", "alert_counts_by_code_hour",
    "top_hot_windows", "alert_episodes", "rule_match_coverage", "threshold_alert_daily_counts",
    "sensor_daily_profile", "window_alert_messages_decode", "final_window_alerts", "threshold_alerts_decode",
    "threshold_alert_dedup", "alert_detection_latency", "alert_rule_drift", "alert_reconciliation",
    "malformed_payload_counts", "rule_band_overlaps", "sensor_window_rule_alerts", "watermark_loss_by_window",
    "stream_record_dedup", "readings_ingest", "sensor_latest_state_upsert", "stream_final_window_alerts",
    "stream_threshold_alert_dedup", "window_alert_state_upsert", "stream_alert_counts_running", "rule_stream_scan",
    "stream_hourly_sensor_summary", "stream_sensor_sessions",
]


def _text(name: str) -> str:
    return resources.files("roomwatch.plans").joinpath("sql", f"{name}.sql").read_text()


def statement(job: str) -> str:
    """The job's full statement, with the shared definitions it uses."""
    body = _text(job)
    used: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for s in SHARED:
            if s not in used and s in text:
                used.add(s)
                pending.append(_text(s))
    used = [s for s in SHARED if s in used]
    if not used:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_text(s)}\n)" for s in used)
    return f"WITH {ctes}\n{body}"


def statements() -> dict[str, str]:
    return {job: statement(job) for job in JOBS}

"""Jobs against their reference SQL run in DuckDB over the same tables."""

import duckdb
import pytest

from roomwatch.plans import core, reference_sql, reports, streams

JOBS = {
    "readings_decode": core.readings_decode, "window_averages": core.window_averages,
    "tumbling_window_averages": core.tumbling_window_averages,
    "sensor_window_averages": reports.sensor_window_averages,
    "hourly_sensor_summary": reports.hourly_sensor_summary, "daily_topic_summary": reports.daily_topic_summary,
    "event_time_lag_stats": reports.event_time_lag_stats, "out_of_range_readings": reports.out_of_range_readings,
    "top_sensors_by_volume": reports.top_sensors_by_volume,
    "duplicate_record_report": reports.duplicate_record_report, "offset_gap_report": reports.offset_gap_report,
    "partition_hourly_volume": reports.partition_hourly_volume, "rules_load": core.rules_load,
    "rule_lookup_any_bound": core.rule_lookup_any_bound, "stale_sensors": reports.stale_sensors,
    "sensor_rolling_average": reports.sensor_rolling_average, "temperature_jumps": reports.temperature_jumps,
    "stuck_sensor_runs": reports.stuck_sensor_runs, "threshold_alert_episodes": reports.threshold_alert_episodes,
    "sensor_sessions": reports.sensor_sessions, "sensor_reporting_gaps": reports.sensor_reporting_gaps,
    "late_readings": reports.late_readings, "alert_topic_hourly_volume": reports.alert_topic_hourly_volume,
    "key_id_conflicts": reports.key_id_conflicts, "window_rule_pairs": core.window_rule_pairs,
    "alert_counts_by_code_hour": reports.alert_counts_by_code_hour, "top_hot_windows": reports.top_hot_windows,
    "alert_episodes": reports.alert_episodes, "rule_match_coverage": reports.rule_match_coverage,
    "threshold_alert_daily_counts": reports.threshold_alert_daily_counts,
    "sensor_daily_profile": reports.sensor_daily_profile,
    "window_alert_messages_decode": reports.window_alert_messages_decode,
    "final_window_alerts": reports.final_window_alerts, "threshold_alerts_decode": reports.threshold_alerts_decode,
    "threshold_alert_dedup": reports.threshold_alert_dedup, "alert_detection_latency": reports.alert_detection_latency,
    "alert_rule_drift": reports.alert_rule_drift, "alert_reconciliation": reports.alert_reconciliation,
    "malformed_payload_counts": reports.malformed_payload_counts, "rule_band_overlaps": reports.rule_band_overlaps,
    "sensor_window_rule_alerts": reports.sensor_window_rule_alerts,
    "watermark_loss_by_window": reports.watermark_loss_by_window,
    "stream_record_dedup": streams.stream_record_dedup, "readings_ingest": streams.readings_ingest,
    "sensor_latest_state_upsert": streams.sensor_latest_state_upsert,
    "stream_final_window_alerts": streams.stream_final_window_alerts,
    "stream_threshold_alert_dedup": streams.stream_threshold_alert_dedup,
    "window_alert_state_upsert": streams.window_alert_state_upsert,
    "stream_alert_counts_running": streams.stream_alert_counts_running, "rule_stream_scan": streams.rule_stream_scan,
    "stream_hourly_sensor_summary": streams.stream_hourly_sensor_summary,
    "stream_sensor_sessions": streams.stream_sensor_sessions,
}


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["sensor_envelopes", "alert_envelopes", "alert_rules"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT * FROM ({sql})")
    cols = [d[0] for d in rel.description]
    # Timestamps and dates as epoch microseconds and day numbers.
    conv = ", ".join(
        f'epoch_us("{c}") AS "{c}"' if t in ("TIMESTAMP", "TIMESTAMP WITH TIME ZONE")
        else f'CAST(date_diff(\'day\', DATE \'1970-01-01\', "{c}") AS BIGINT) AS "{c}"' if t == "DATE"
        else f'"{c}"' for c, t in zip(cols, [str(d[1]) for d in rel.description]))
    out = con.execute(f"SELECT {conv} FROM ({sql})").fetchall()
    return cols, [dict(zip(cols, r)) for r in out]


def test_every_statement_has_a_job():
    assert set(reference_sql.JOBS) == set(JOBS)

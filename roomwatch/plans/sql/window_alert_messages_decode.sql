SELECT * FROM window_alert_records

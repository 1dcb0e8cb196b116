from roomwatch.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    names = set(jobs())
    assert {"window_rule_alerts", "readings_ingest", "cusum_drift_detection", "temperature_forecast"} <= names
    assert not names & {"decoded", "typed_rules"}
    main(["--list"])
    out = capsys.readouterr().out
    assert "window_rule_alerts: " in out


def test_run_writes_result(spark, small_dir, scratch):
    main(["duplicate_record_report", "--data-dir", small_dir, "--out", f"{scratch}/dups"])
    assert spark.read.parquet(f"{scratch}/dups").columns == ["topic", "partition", "offset", "copies"]

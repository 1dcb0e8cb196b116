SELECT * FROM threshold_records

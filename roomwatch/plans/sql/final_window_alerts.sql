SELECT * FROM final_alerts

SELECT
    runs.run_time,
    count(alert_id) AS critical_alerts,
    max(alerts.run_time) AS latest_alert_time,
    critical_alerts > 0 AS notification_due
FROM (SELECT DISTINCT run_time FROM metric_history) runs
LEFT JOIN (FROM alert_history WHERE lower(severity) = 'critical') alerts
    ON alerts.run_time BETWEEN runs.run_time - INTERVAL 5 MINUTE AND runs.run_time
GROUP BY runs.run_time

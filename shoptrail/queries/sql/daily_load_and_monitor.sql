WITH raised AS ${monitoring_alerts},
critical AS (
    SELECT run_time FROM raised WHERE severity = 'critical'
    UNION ALL
    SELECT run_time FROM alert_history WHERE lower(severity) = 'critical'
)
SELECT
    *,
    (SELECT count(*) FROM raised WHERE raised.run_time = runs.run_time) AS alerts_raised,
    EXISTS (
        FROM critical
        WHERE critical.run_time BETWEEN runs.run_time - INTERVAL 5 MINUTE AND runs.run_time
    ) AS notification_due
FROM ${daily_runs} runs

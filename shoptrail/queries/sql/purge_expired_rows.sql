SELECT
    'raw_events' AS table_name,
    count(*) AS rows_before,
    count(*) FILTER (delivery_date < DATE '2025-03-02') AS rows_removed,
    rows_before - rows_removed AS rows_kept,
    min(delivery_date) FILTER (delivery_date >= DATE '2025-03-02') AS oldest_kept
FROM raw_events
UNION ALL
SELECT
    'alert_history',
    count(*),
    count(*) FILTER (run_time < DATE '2024-04-01') AS removed,
    count(*) - removed,
    min(run_time::DATE) FILTER (run_time >= DATE '2024-04-01')
FROM alert_history

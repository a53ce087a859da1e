SELECT
    window_start,
    count(*) FILTER (is_on_time) AS on_time_transactions,
    count(*) AS final_transactions,
    ${percent:count(revenue) FILTER (is_on_time), on_time_transactions} AS on_time_pct,
    ${percent:count(revenue), count(*)} AS final_pct,
    if(on_time_pct < 95, 'CRITICAL', 'INFO') AS on_time_severity,
    if(final_pct < 95, 'CRITICAL', 'INFO') AS final_severity
FROM (
    SELECT
        revenue,
        date_trunc('hour', transaction_time) AS window_start,
        received_at <= window_start + INTERVAL 1 HOUR AS is_on_time
    FROM ${graded}
    WHERE transaction_time IS NOT NULL
)
GROUP BY window_start
HAVING on_time_severity <> final_severity

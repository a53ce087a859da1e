-- The metrics of each run_date in the table loads, over the staged rows with that run_date.
SELECT
    run_date,
    run_date + INTERVAL 150 MINUTE AS run_time,
    count(row_id) AS total_events,
    count(row_id) - count(timestamp_parsed) AS bad_timestamps,
    coalesce(bad_timestamps / nullif(total_events, 0), 0) AS bad_ts_pct,
    count(*) FILTER (${is_monitored}) AS tx_count,
    count(coalesce(revenue_val, total_val)) FILTER (${is_monitored}) AS tx_with_revenue,
    coalesce(tx_with_revenue / nullif(tx_count, 0), 1) AS tx_with_revenue_ratio,
    round(coalesce(sum(revenue_val), 0), 2)::DECIMAL(18, 2) AS total_revenue,
    count(DISTINCT transaction_id) FILTER (copies > 1) AS duplicate_tx_count,
    CASE
        WHEN total_events = 0 THEN 'critical'
        WHEN bad_ts_pct > 0.01 OR tx_with_revenue_ratio < 0.95 OR duplicate_tx_count > 0
            THEN 'warning'
        ELSE 'ok'
    END AS overall_status
FROM loads
LEFT JOIN (
    SELECT *, $1 AS run_date, count(*) OVER (PARTITION BY run_date, transaction_id) AS copies
    FROM ${staged}
) USING (run_date)
GROUP BY run_date

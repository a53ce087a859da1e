SELECT
    delivery_date,
    count(row_id) AS total_events,
    count(*) OVER earlier AS baseline_days,
    avg(total_events) OVER earlier AS baseline_mean,
    stddev_samp(total_events) OVER earlier AS baseline_std,
    CASE
        WHEN baseline_days < 7 THEN 'no_history'
        WHEN total_events < baseline_mean - 3 * baseline_std THEN 'drop'
        WHEN total_events > baseline_mean + 3 * baseline_std THEN 'surge'
        ELSE 'normal'
    END AS verdict
FROM ${delivery_days} LEFT JOIN raw_events USING (delivery_date)
GROUP BY delivery_date
WINDOW earlier AS (ORDER BY delivery_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)

WITH readings AS MATERIALIZED (
    SELECT
        run,
        run_date,
        run_time,
        unnest(['total_events', 'bad_ts_pct', 'tx_with_revenue_ratio', 'total_revenue']) AS metric,
        unnest([total_events::DOUBLE, bad_ts_pct, tx_with_revenue_ratio, total_revenue::DOUBLE])
            AS x
    FROM (SELECT *, row_number() OVER () AS run FROM metric_history)
)
SELECT
    own.run_time,
    own.metric,
    own.x AS metric_value,
    count(past.x) AS baseline_runs,
    avg(past.x) AS baseline_mean,
    stddev_samp(past.x) AS baseline_std,
    CASE WHEN baseline_runs >= 7 AND min(past.x) < max(past.x)
    THEN (own.x - baseline_mean) / baseline_std END AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM readings own
LEFT JOIN readings past
    ON past.metric = own.metric AND past.run_date BETWEEN own.run_date - 28 AND own.run_date - 1
GROUP BY own.run, own.run_time, own.metric, own.x

WITH runs AS (
    SELECT
        *,
        '; tx_with_rev_ratio=' || coalesce(${percent:tx_with_revenue, tx_count}::VARCHAR, '100.00')
            || '%; dup_tx=' || duplicate_tx_count AS figures
    FROM ${daily_runs}
)
SELECT
    epoch_us(run_time) * 10 + 1 AS alert_id,
    run_time,
    'warning' AS severity,
    'Data QC issues' AS alert_name,
    'bad_ts_pct=' || ${percent:bad_timestamps, total_events} || '%' || figures AS detail
FROM runs
WHERE overall_status = 'warning'
UNION ALL
SELECT
    epoch_us(run_time) * 10 + 2,
    run_time,
    'critical',
    'Severe pipeline problem',
    'total_events=' || total_events || figures
FROM runs
WHERE total_events = 0 OR tx_with_revenue_ratio < 0.80 OR duplicate_tx_count > 5

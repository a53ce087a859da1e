WITH measured AS (
    SELECT
        level::DECIMAL(5, 2) AS level,
        hours,
        count(transaction_time) AS total,
        if(total > 0, count(revenue), NULL) AS priced,
        ${percent:priced, total} AS pct,
        coalesce(pct < level, false) AS is_breach
    FROM (VALUES (95, 24), (98, 48), (95, 1)) AS settings (level, hours)
    LEFT JOIN ${graded} ON transaction_time >= TIMESTAMP '2025-04-01 02:30:00' - to_hours(hours)
    GROUP BY settings.level, hours
)
SELECT
    TIMESTAMP '2025-04-01 02:30:00' AS alert_timestamp,
    if(is_breach, 'CRITICAL', 'INFO') AS alert_severity,
    if(is_breach, 'NULL_REVENUE_THRESHOLD_BREACH', 'NULL_REVENUE_CHECK_PASSED') AS alert_type,
    format(
        if(
            is_breach,
            'Revenue completeness is {}% (threshold: {}%)',
            'Revenue completeness is {}% - Above threshold of {}%'
        ),
        coalesce(pct::VARCHAR, ''),
        level::VARCHAR
    ) AS alert_message,
    total AS total_transactions,
    priced AS transactions_with_revenue,
    total - priced AS null_revenue_transactions,
    pct AS current_completeness_pct,
    level AS threshold_pct,
    if(is_breach, level - pct, NULL)::DECIMAL(5, 2) AS gap_from_threshold,
    hours AS lookback_hours,
    if(
        is_breach,
        'Investigate revenue tracking implementation and data pipeline',
        'No action required'
    ) AS recommended_action
FROM measured

SELECT
    transaction_time::DATE AS transaction_date,
    count(*) AS total_transactions,
    count(revenue) AS transactions_with_revenue,
    count(*) - count(revenue) AS transactions_with_null_revenue,
    ${percent:count(revenue), count(*)} AS revenue_completeness_pct,
    avg(revenue_completeness_pct) OVER (ORDER BY transaction_date ROWS 6 PRECEDING)::DECIMAL(9, 6)
        AS rolling_7day_completeness_pct,
    coalesce(sum(revenue), 0) AS total_revenue,
    if(revenue_completeness_pct < 95, 'BELOW_THRESHOLD', 'ACCEPTABLE') AS daily_status
FROM ${graded}
WHERE transaction_time >= TIMESTAMP '2025-01-01 02:30:00'
GROUP BY transaction_date

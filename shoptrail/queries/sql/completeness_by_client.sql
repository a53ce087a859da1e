SELECT
    client_id,
    count(*) AS total_transactions,
    count(revenue) AS transactions_with_revenue,
    count(*) - count(revenue) AS transactions_with_null_revenue,
    ${percent:count(revenue), count(*)} AS revenue_completeness_pct,
    coalesce(sum(revenue), 0) AS total_revenue,
    avg(revenue) AS avg_revenue,
    CASE
        WHEN transactions_with_revenue = 0 THEN 'ALL_TRANSACTIONS_NULL_REVENUE'
        WHEN revenue_completeness_pct < 50 THEN 'MAJORITY_NULL_REVENUE'
        WHEN revenue_completeness_pct < 95 THEN 'BELOW_THRESHOLD'
        ELSE 'ACCEPTABLE'
    END AS client_status,
    max(transaction_time) AS last_transaction_time,
    (DATE '2025-04-01' - last_transaction_time::DATE)::INTEGER AS days_since_last_transaction
FROM ${graded}
GROUP BY client_id
HAVING transactions_with_null_revenue > 0

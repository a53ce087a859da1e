WITH clients AS (
    SELECT
        client_id, total_transactions, transactions_with_null_revenue,
        revenue_completeness_pct, client_status
    FROM ${completeness_by_client}
)
SELECT
    'consistent' AS list_name,
    row_number() OVER (ORDER BY transactions_with_null_revenue DESC, client_id) AS position,
    *
FROM clients
WHERE client_status IN ('ALL_TRANSACTIONS_NULL_REVENUE', 'MAJORITY_NULL_REVENUE')
UNION ALL
SELECT 'partial', row_number() OVER (ORDER BY revenue_completeness_pct, client_id), *
FROM clients
WHERE client_status IN ('BELOW_THRESHOLD', 'MAJORITY_NULL_REVENUE')

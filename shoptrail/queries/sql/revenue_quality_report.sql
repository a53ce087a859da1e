-- with graded = build_transactions
SELECT
    'summary' AS section, 1::BIGINT AS position, 'OVERALL SUMMARY' AS item, NULL::VARCHAR AS detail,
    validation_status_95pct AS status,
    total_transactions, transactions_with_revenue, transactions_with_null_revenue,
    revenue_completeness_pct, total_revenue, NULL::TIMESTAMP AS latest_time
FROM ${revenue_completeness}
UNION ALL
SELECT
    'trend', position, transaction_date::VARCHAR, NULL, daily_status,
    total_transactions, transactions_with_revenue, transactions_with_null_revenue,
    revenue_completeness_pct, total_revenue, NULL
FROM ${recent_completeness_trend}
WHERE transaction_date >= DATE '2025-03-26'
UNION ALL
SELECT
    'dimensions', position, dimension_type, dimension_value, dimension_status,
    total_transactions, transactions_with_revenue, transactions_with_null_revenue,
    revenue_completeness_pct, NULL, NULL
FROM ${dimensions_below_threshold}
UNION ALL
SELECT
    'clients', position, client_id, NULL, client_status,
    total_transactions, transactions_with_revenue, transactions_with_null_revenue,
    revenue_completeness_pct, NULL, last_transaction_time
FROM ${top_issue_clients}
UNION ALL
SELECT
    'issues',
    row_number() OVER (ORDER BY transaction_time DESC, transaction_id, client_id) AS place,
    transaction_id, client_id, revenue_issue_type, NULL, NULL, NULL, NULL, NULL, transaction_time
FROM ${revenue_issues}
QUALIFY place <= 10

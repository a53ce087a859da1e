SELECT
    COLUMNS(lambda name: name <> 'received_at'),
    CASE sign(revenue)
        WHEN 0 THEN 'ZERO_REVENUE' WHEN -1 THEN 'NEGATIVE_REVENUE' ELSE 'NULL_REVENUE'
    END AS revenue_issue_type,
    CASE sign(revenue) WHEN 0 THEN 'MEDIUM' WHEN -1 THEN 'CRITICAL' ELSE 'HIGH' END
        AS issue_severity,
    CASE
        WHEN revenue = 0 THEN 'Zero value transaction - possible test or refund'
        WHEN revenue < 0 THEN 'Negative revenue - likely refund or data error'
        WHEN transaction_id IS NULL THEN 'Missing transaction_id - data extraction issue'
        ELSE 'Transaction captured but revenue not recorded'
    END AS potential_root_cause,
    (DATE '2025-04-01' - transaction_time::DATE)::INTEGER AS days_since_transaction,
    CASE
        WHEN transaction_time >= TIMESTAMP '2025-03-31 02:00:00' THEN 'Last 24 hours'
        WHEN days_since_transaction <= 7 THEN 'Last 7 days'
        WHEN days_since_transaction <= 30 THEN 'Last 30 days'
        ELSE 'Older than 30 days'
    END AS transaction_age_category
FROM ${graded}
WHERE (revenue > 0) IS NOT TRUE

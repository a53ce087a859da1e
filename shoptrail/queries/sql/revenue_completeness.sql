SELECT
    DATE '2025-04-01' AS check_date,
    count(*) AS total_transactions,
    count_if(revenue IS NOT NULL)::BIGINT AS transactions_with_revenue,
    count_if(revenue IS NULL)::BIGINT AS transactions_with_null_revenue,
    ${percent:count(revenue), count(*)} AS revenue_completeness_pct,
    count_if((revenue = 0) IS TRUE)::BIGINT AS transactions_with_zero_revenue,
    count_if((revenue < 0) IS TRUE)::BIGINT AS transactions_with_negative_revenue,
    count_if((revenue > 0) IS TRUE)::BIGINT AS transactions_with_positive_revenue,
    avg(revenue) AS avg_revenue,
    min(revenue) AS min_revenue,
    max(revenue) AS max_revenue,
    sum(coalesce(revenue, 0)) AS total_revenue,
    CASE
        WHEN revenue_completeness_pct >= 95 THEN 'PASS'
        WHEN revenue_completeness_pct >= 90 THEN 'WARNING'
        ELSE 'FAIL'
    END AS validation_status_95pct,
    CASE
        WHEN revenue_completeness_pct >= 98 THEN 'PASS'
        WHEN revenue_completeness_pct >= 95 THEN 'WARNING'
        ELSE 'FAIL'
    END AS validation_status_98pct,
    (95 - revenue_completeness_pct)::DECIMAL(5, 2) AS gap_from_95pct_threshold
FROM ${graded}

-- with graded = build_transactions
SELECT 'vw_events_enriched' AS view_name, count(*) AS row_count FROM raw_events
UNION ALL
SELECT 'vw_sessions', count(*) FROM ${build_sessions}
UNION ALL
SELECT 'vw_transactions', count(*) FROM ${build_transactions}
UNION ALL
SELECT 'vw_attribution', count(*) FROM ${attribute_transactions}
UNION ALL
SELECT 'vw_dq_revenue_completeness', count(*) FROM ${revenue_completeness}
UNION ALL
SELECT 'vw_dq_null_revenue_transactions', count(*) FROM ${revenue_issues}
UNION ALL
SELECT 'vw_dq_revenue_completeness_trend', count(*) FROM ${completeness_trend}
UNION ALL
SELECT 'vw_dq_revenue_completeness_by_dimension', count(*) FROM ${completeness_by_dimension}
UNION ALL
SELECT 'vw_dq_revenue_completeness_by_client', count(*) FROM ${completeness_by_client}

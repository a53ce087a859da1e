SELECT
    event_name,
    count(*) AS event_count,
    ${is_audit_purchase} AS in_audit,
    ${is_purchase} AS in_transactions,
    ${is_monitored} AS in_monitoring,
    coalesce(sum(revenue) FILTER (${is_purchase}), 0) AS transaction_revenue,
    coalesce(sum(revenue_val), 0)::DECIMAL(28, 4) AS monitored_revenue
FROM ${staged} JOIN (SELECT row_id, revenue FROM ${enrich_events}) USING (row_id)
GROUP BY event_name

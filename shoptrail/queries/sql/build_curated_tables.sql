SELECT
    table_name,
    count(is_row) AS row_count,
    count(DISTINCT client_id) AS client_count,
    min(time) AS first_time,
    max(time) AS last_time,
    sum(events_count)::BIGINT AS events_total,
    sum(revenue) AS revenue_total
FROM (SELECT unnest(['events_enriched', 'sessions', 'transactions', 'attribution']) AS table_name)
LEFT JOIN (
    SELECT 'events_enriched', true, client_id, event_ts, NULL, revenue FROM ${enrich_events}
    UNION ALL
    SELECT 'sessions', true, client_id, session_start, events_count, NULL FROM ${build_sessions}
    UNION ALL
    SELECT unnest(['transactions', 'attribution']), true, client_id, transaction_time, NULL, revenue
    FROM ${build_transactions}
) AS written (table_name, is_row, client_id, time, events_count, revenue) USING (table_name)
GROUP BY table_name

-- Every pair of a transaction and one of its touches; a transaction without any has one null row.
SELECT t.transaction_id, t.client_id, t.transaction_time, t.revenue, e.event_ts, e.channel
FROM ${build_transactions} t
LEFT JOIN ${enrich_events} e
    ON e.client_id = t.client_id
    AND e.event_ts BETWEEN t.transaction_time - INTERVAL 168 HOUR AND t.transaction_time

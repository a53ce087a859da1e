SELECT
    transaction_id, client_id, min(event_ts) AS transaction_time, sum(revenue) AS revenue,
    max(channel) AS channel, max(device_category) AS device
FROM ${enrich_events}
WHERE ${is_purchase}
GROUP BY ALL

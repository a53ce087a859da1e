SELECT
    delivery_date,
    (delivery_date - ${instant:timestamp_str}::DATE)::INTEGER AS lag_days,
    count(*) AS event_count,
    count(DISTINCT client_id) AS client_count,
    count(*) FILTER (${is_purchase}) AS purchase_events,
    count(*) / sum(count(*)) OVER (PARTITION BY delivery_date) AS delivery_share
FROM raw_events
GROUP BY delivery_date, lag_days

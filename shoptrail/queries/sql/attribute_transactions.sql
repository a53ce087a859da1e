SELECT
    transaction_id, client_id, transaction_time, revenue,
    first(channel ORDER BY event_ts, channel) AS first_click_channel,
    last(channel ORDER BY event_ts, channel) AS last_click_channel
FROM ${touches}
GROUP BY ALL

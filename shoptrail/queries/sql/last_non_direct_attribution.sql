SELECT
    transaction_id, client_id, transaction_time, revenue,
    last(channel ORDER BY channel <> 'direct', event_ts, channel) AS credited_channel,
    max(event_ts) FILTER (channel <> 'direct') AS touch_time
FROM ${touches}
GROUP BY ALL

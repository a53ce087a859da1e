SELECT
    transaction_id, client_id, transaction_time,
    count(event_ts) AS touch_count,
    count(DISTINCT channel) AS channel_count,
    min(event_ts) AS first_touch_time,
    date_diff('second', first_touch_time, transaction_time) AS seconds_to_purchase
FROM ${touches}
GROUP BY transaction_id, client_id, transaction_time

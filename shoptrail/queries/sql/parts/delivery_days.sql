SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE
    AS delivery_date
FROM raw_events

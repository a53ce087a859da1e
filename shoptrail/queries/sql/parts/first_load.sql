FROM raw_events WHERE delivery_date <= DATE '2025-03-15'

-- with tracked = csv_by_position
SELECT
    client_id, page_url, referrer, timestamp_str, event_name, event_data, user_agent,
    timestamp_parsed, transaction_id, revenue_val, NULL::VARCHAR AS session_id
FROM ${staged}

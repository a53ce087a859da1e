SELECT
    nullif(fields[1], '') AS client_id,
    nullif(fields[2], '') AS page_url,
    nullif(fields[3], '') AS referrer,
    nullif(fields[4], '') AS timestamp_str,
    nullif(fields[5], '') AS event_name,
    nullif(fields[6], '') AS event_data,
    nullif(fields[7], '') AS user_agent
FROM ${csv_fields}
WHERE NOT is_header AND len(fields) = 7

SELECT
    session_id,
    client_id,
    session_seq,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(*) AS events_count,
    count(DISTINCT page_url) AS unique_pages,
    max(channel) AS channel,
    max(device_category) AS device,
    date_diff('second', session_start, session_end) AS session_duration_seconds
FROM ${session_events}
GROUP BY session_id, client_id, session_seq

SELECT
    *,
    sum(new_session_flag)
        OVER (PARTITION BY client_id ORDER BY event_ts NULLS FIRST, row_id)::BIGINT AS session_seq,
    concat(client_id, '_', session_seq) AS session_id
FROM (
    SELECT
        row_id,
        client_id,
        event_ts,
        if(date_diff('minute', lag(event_ts) OVER visit, event_ts) <= 30, 0, 1) AS new_session_flag
    FROM ${enrich_events}
    WINDOW visit AS (PARTITION BY client_id ORDER BY event_ts NULLS FIRST, row_id)
)

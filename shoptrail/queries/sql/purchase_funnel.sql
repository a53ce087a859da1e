-- Each session is spelled as a word with one letter per step, and the word is matched.
SELECT
    device,
    count(*) AS session_count,
    count(*) FILTER (steps LIKE '%a%') AS cart_sessions,
    count(*) FILTER (steps LIKE '%a%c%') AS checkout_sessions,
    count(*) FILTER (steps LIKE '%a%c%p%') AS purchase_sessions,
    count(*) FILTER (steps LIKE '%p%') - purchase_sessions AS out_of_sequence_sessions
FROM (
    SELECT
        max(device_category) AS device,
        string_agg(
            CASE
                WHEN lower(event_name) = 'add_to_cart' THEN 'a'
                WHEN lower(event_name) = 'checkout_started' THEN 'c'
                WHEN ${is_purchase} THEN 'p'
            END,
            '' ORDER BY event_ts, row_id
        ) AS steps
    FROM ${session_events}
    GROUP BY client_id, session_seq
)
GROUP BY device

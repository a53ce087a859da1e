SELECT
    row_id,
    parsed_ts,
    CASE WHEN client_id IS NOT NULL
    THEN lag(parsed_ts) OVER (PARTITION BY client_id ORDER BY row_id) END AS previous_ts,
    parsed_ts < TIMESTAMP '2025-02-15 00:00:00' AS too_early,
    parsed_ts > TIMESTAMP '2025-04-01 02:30:00' AS in_future,
    coalesce(parsed_ts < previous_ts, false) AS out_of_order
FROM ${export}
WHERE parsed_ts IS NOT NULL
QUALIFY too_early OR in_future OR out_of_order

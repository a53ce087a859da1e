WITH loads AS (SELECT DATE '2025-04-01' AS run_date)
SELECT
    * EXCLUDE (overall_status, in_sessions),
    total_events AS session_raw_count,
    in_sessions AS session_events_sum,
    abs(in_sessions - total_events) / nullif(total_events, 0) AS session_mismatch_pct,
    overall_status,
    NULL::VARCHAR AS notes
FROM (
    SELECT *, (SELECT coalesce(sum(events_count), 0)::BIGINT FROM ${build_sessions}) AS in_sessions
    FROM ${load_figures:DATE '2025-04-01'}
)

WITH early AS ${first_load}
SELECT
    fresh.*,
    CASE
        WHEN stale.session_seq IS NULL THEN 'inserted'
        WHEN stale IS DISTINCT FROM fresh THEN 'updated'
        ELSE 'kept'
    END AS refresh_action
FROM ${build_sessions} fresh
LEFT JOIN (WITH raw_events AS (FROM early) FROM ${build_sessions}) stale
    ON stale.client_id IS NOT DISTINCT FROM fresh.client_id
    AND stale.session_seq = fresh.session_seq

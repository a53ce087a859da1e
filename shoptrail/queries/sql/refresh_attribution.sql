WITH early AS ${first_load}
SELECT
    fresh.*,
    CASE
        WHEN stale.is_stored IS NULL THEN 'inserted'
        WHEN stale.first_click_channel IS DISTINCT FROM fresh.first_click_channel
            OR stale.last_click_channel IS DISTINCT FROM fresh.last_click_channel THEN 'recredited'
        ELSE 'same_credit'
    END AS refresh_action
FROM ${attribute_transactions} fresh
LEFT JOIN (
    WITH raw_events AS (FROM early) SELECT *, true AS is_stored FROM ${attribute_transactions}
) stale
    ON stale.transaction_id IS NOT DISTINCT FROM fresh.transaction_id
    AND stale.client_id IS NOT DISTINCT FROM fresh.client_id

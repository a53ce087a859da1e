SELECT
    t.*,
    CASE WHEN is_new THEN 'inserted' WHEN is_settled THEN 'kept' ELSE 'updated' END
        AS refresh_action
FROM ${build_transactions} t
JOIN (
    SELECT
        transaction_id,
        e.client_id,
        min(delivery_date) > DATE '2025-03-15' AS is_new,
        max(delivery_date) <= DATE '2025-03-15' AS is_settled
    FROM ${enrich_events} e JOIN (SELECT row_id, delivery_date FROM raw_events) USING (row_id)
    WHERE ${is_purchase}
    GROUP BY ALL
) d ON t.transaction_id IS NOT DISTINCT FROM d.transaction_id
    AND t.client_id IS NOT DISTINCT FROM d.client_id

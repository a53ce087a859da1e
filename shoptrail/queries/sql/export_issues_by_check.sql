WITH failures AS (
    SELECT 'bad_timestamps' AS check_name, row_id FROM ${bad_timestamps}
    UNION ALL SELECT 'duplicate_transactions', row_id FROM ${duplicate_transactions}
    UNION ALL SELECT 'purchases_without_cart', row_id FROM ${purchases_without_cart}
    UNION ALL SELECT 'malformed_json', row_id FROM ${malformed_json}
    UNION ALL SELECT issue || '_values', row_id FROM ${revenue_value_issues}
)
SELECT
    check_name,
    row_id,
    user_id,
    event_name,
    CASE check_name
        WHEN 'bad_timestamps' THEN event_timestamp
        WHEN 'duplicate_transactions' THEN transaction_id
        WHEN 'purchases_without_cart' THEN event_name
        WHEN 'malformed_json' THEN event_properties
        ELSE value
    END AS checked_value,
    row_number() OVER (PARTITION BY check_name ORDER BY row_id) <= 100 AS in_sample
FROM failures
JOIN ${export_text} USING (row_id)

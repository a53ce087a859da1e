SELECT
    row_id,
    event_id,
    parsed_ts,
    amount,
    CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN count(event_id) OVER (PARTITION BY event_id, defect ORDER BY row_id) > 1 THEN 'repeat'
        ELSE 'clean'
    END AS outcome
FROM (
    SELECT
        *,
        CASE
            WHEN parsed_ts IS NULL THEN 'bad_timestamp'
            WHEN NOT ${valid_json:event_properties} THEN 'malformed_json'
            WHEN ${is_audit_purchase} AND (amount > 0) IS NOT TRUE THEN 'bad_value'
        END AS defect
    FROM ${export}
)

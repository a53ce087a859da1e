SELECT * EXCLUDE (amount)
FROM ${export}
WHERE row_id IN (
    SELECT row_id FROM ${bad_timestamps}
    UNION SELECT row_id FROM ${duplicate_transactions}
    UNION SELECT row_id FROM ${revenue_value_issues}
    UNION SELECT row_id FROM ${malformed_json}
)

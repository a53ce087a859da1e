SELECT row_id, user_id, event_name
FROM ${export}
WHERE user_id IS NOT NULL
QUALIFY ${is_audit_purchase} AND NOT bool_or(${is_audit_cart})
    OVER (PARTITION BY user_id ORDER BY parsed_ts NULLS LAST, row_id)

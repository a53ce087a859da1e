SELECT
    row_id,
    event_name,
    product_id,
    CASE WHEN product_id IS NULL THEN 'missing_product' ELSE 'unknown_product' END AS issue
FROM ${export_text} ANTI JOIN product_catalog USING (product_id)
WHERE ${is_audit_cart} OR ${is_audit_purchase}

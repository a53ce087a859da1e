SELECT
    event_id,
    count(*) AS copies,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id,
    count(DISTINCT [
        event_name, event_timestamp, user_id, client_id, transaction_id,
        value, currency, product_id, event_properties
    ]) AS variants,
    variants > 1 AS is_conflict
FROM ${export_text}
GROUP BY event_id
HAVING count(event_id) > 1

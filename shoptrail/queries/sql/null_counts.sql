SELECT
    unnest(
        ['user_id', 'client_id', 'transaction_id', 'value', 'currency', 'product_id', 'session_id']
    ) AS field,
    total_rows - unnest(filled) AS null_count,
    total_rows
FROM (
    SELECT
        count(*) AS total_rows,
        [
            count(user_id), count(client_id), count(transaction_id),
            count(value), count(currency), count(product_id), NULL
        ] AS filled
    FROM ${export_text}
)

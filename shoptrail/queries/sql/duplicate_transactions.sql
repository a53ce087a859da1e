SELECT
    row_id,
    transaction_id,
    count(transaction_id) OVER (PARTITION BY transaction_id) AS occurrences
FROM ${export_text}
QUALIFY occurrences > 1

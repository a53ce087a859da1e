SELECT
    row_number() OVER (ORDER BY transaction_time DESC, transaction_id, client_id, row_id)
        AS position,
    *
FROM ${revenue_issues}
QUALIFY position <= 10

SELECT row_number() OVER (ORDER BY transactions_with_null_revenue DESC, client_id) AS position, *
FROM ${completeness_by_client}
QUALIFY position <= 20

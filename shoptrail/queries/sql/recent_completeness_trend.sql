SELECT row_number() OVER (ORDER BY transaction_date DESC) AS position, *
FROM ${completeness_trend}
WHERE transaction_date >= DATE '2025-03-03'

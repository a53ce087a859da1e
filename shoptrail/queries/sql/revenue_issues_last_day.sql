SELECT row_number() OVER (ORDER BY transaction_time DESC, row_id) AS position, *
FROM ${revenue_issues}
WHERE transaction_age_category = 'Last 24 hours'

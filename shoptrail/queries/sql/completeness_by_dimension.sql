SELECT
    dimension_type,
    dimension_value,
    count(*) AS total_transactions,
    count(revenue) AS transactions_with_revenue,
    count(*) - count(revenue) AS transactions_with_null_revenue,
    ${percent:count(revenue), count(*)} AS revenue_completeness_pct,
    if(
        revenue_completeness_pct < 95,
        'BELOW_THRESHOLD',
        if(revenue_completeness_pct < 98, 'WARNING', 'ACCEPTABLE')
    ) AS dimension_status
FROM (
    SELECT
        unnest(['CHANNEL', 'DEVICE', 'HOUR_OF_DAY', 'DAY_OF_WEEK']) AS dimension_type,
        unnest([
            coalesce(channel, 'Unknown'), coalesce(device, 'Unknown'),
            hour(transaction_time)::VARCHAR, dayname(transaction_time)
        ]) AS dimension_value,
        revenue
    FROM ${graded}
)
GROUP BY dimension_type, dimension_value

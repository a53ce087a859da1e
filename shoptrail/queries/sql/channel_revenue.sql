SELECT
    model,
    channel,
    count(*) AS transaction_count,
    count(revenue) AS transactions_with_revenue,
    coalesce(sum(revenue), 0) AS total_revenue
FROM (
    SELECT
        unnest(['first_click', 'last_click']) AS model,
        unnest([first_click_channel, last_click_channel]) AS channel,
        revenue
    FROM ${attribute_transactions}
)
GROUP BY ALL

SELECT
    channel,
    sum(1 / n) AS credited_transactions,
    sum(coalesce(revenue, 0) / n) AS credited_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id, client_id) AS n FROM ${touches})
GROUP BY channel

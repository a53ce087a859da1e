SELECT
    transaction_id,
    count(*) AS event_rows,
    count(DISTINCT delivery_date) AS deliveries,
    count(DISTINCT client_id) AS client_count,
    min(delivery_date) AS first_delivery,
    max(delivery_date) AS last_delivery,
    max(in_delivery) > 1 AS seen_by_daily_check
FROM (
    SELECT *, count(*) OVER (PARTITION BY transaction_id, delivery_date) AS in_delivery
    FROM ${staged}
)
GROUP BY transaction_id
HAVING count(transaction_id) > 1

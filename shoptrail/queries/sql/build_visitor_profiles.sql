WITH buyers AS (
    SELECT
        client_id,
        count(*) AS orders,
        sum(revenue) AS revenue,
        min(transaction_time) AS bought,
        first(first_click_channel ORDER BY transaction_time NULLS LAST) AS first_click,
        first(last_click_channel ORDER BY transaction_time NULLS LAST) AS last_click
    FROM ${attribute_transactions}
    GROUP BY client_id
)
SELECT
    s.client_id,
    sum(s.events_count)::BIGINT AS events_count,
    count(*) AS session_count,
    min(session_start) AS first_seen,
    max(session_end) AS last_seen,
    coalesce(orders, 0) AS transaction_count,
    coalesce(revenue, 0) AS total_revenue,
    bought AS first_purchase_time,
    first_click AS acquisition_channel,
    last_click AS closing_channel,
    sum((session_start <= bought)::INTEGER)::BIGINT AS sessions_to_purchase
FROM ${build_sessions} s
LEFT JOIN buyers b ON s.client_id IS NOT DISTINCT FROM b.client_id
GROUP BY ALL

SELECT
    transaction_id,
    client_id,
    count(*) AS event_rows,
    count(*) FILTER (copy = 1) AS distinct_events,
    sum(revenue) AS reported_revenue,
    sum(revenue) FILTER (copy = 1) AS corrected_revenue
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY
                client_id, page_url, referrer, timestamp_str, event_name, event_data, user_agent
        ) AS copy
    FROM raw_events JOIN ${extract_payload} USING (row_id)
    WHERE ${is_purchase}
)
GROUP BY transaction_id, client_id
HAVING max(copy) > 1

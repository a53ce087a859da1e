SELECT
    delivery_date,
    device_category,
    CASE
        WHEN coalesce(event_data, '') = '' THEN 'no_payload'
        WHEN doc IS NULL THEN 'malformed_payload'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
        WHEN coalesce(json_type(doc, '$.revenue'), 'NULL') = 'NULL' THEN 'no_revenue_member'
        ELSE 'not_a_number'
    END AS cause,
    count(*) AS event_count,
    count(revenue_val) AS recoverable_events,
    coalesce(sum(revenue_val), 0)::DECIMAL(28, 4) AS recoverable_revenue
FROM ${staged} JOIN (SELECT row_id, revenue, device_category FROM ${enrich_events}) USING (row_id)
WHERE ${is_purchase} AND revenue IS NULL
GROUP BY ALL

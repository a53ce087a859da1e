SELECT
    event_name,
    member_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS value_type,
    count(*) AS event_count,
    min(delivery_date) AS first_delivery,
    max(delivery_date) AS last_delivery
FROM (
    SELECT *, json_type(doc, '/' || replace(replace(member_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS member_name FROM ${payloads})
)
GROUP BY ALL

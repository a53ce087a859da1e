WITH daily AS (
    SELECT event_date, [count(DISTINCT user_id), count(DISTINCT product_id)] AS counts
    FROM ${export_days} LEFT JOIN ${export} ON parsed_ts::DATE = event_date
    GROUP BY event_date
)
SELECT
    *,
    lag(distinct_values) OVER (PARTITION BY field ORDER BY event_date) AS previous_values,
    (distinct_values - previous_values) / nullif(previous_values, 0) AS growth,
    coalesce(distinct_values > 2 * previous_values, false) AS is_spike
FROM (
    SELECT unnest(['user_id', 'product_id']) AS field, event_date, unnest(counts) AS distinct_values
    FROM daily
)

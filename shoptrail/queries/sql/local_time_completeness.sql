WITH stamped AS (
    SELECT
        min(event_ts) AS utc_time,
        first(event_ts + to_minutes(ahead) ORDER BY event_ts NULLS LAST, ahead) AS own_time,
        sum(revenue) AS revenue
    FROM ${enrich_events}
    JOIN (
        SELECT row_id, coalesce(${offset_minutes:timestamp_str}, 0) AS ahead FROM raw_events
    ) USING (row_id)
    WHERE ${is_purchase}
    GROUP BY transaction_id, client_id
)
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
        if(revenue_completeness_pct < 98 AND dimension_type <> 'DATE', 'WARNING', 'ACCEPTABLE')
    ) AS dimension_status,
    sum(coalesce(revenue, 0)) AS total_revenue,
    count(*) FILTER (dimension_value <> utc_value) AS shifted_transactions
FROM (
    SELECT
        unnest(['DATE', 'HOUR_OF_DAY', 'DAY_OF_WEEK']) AS dimension_type,
        unnest([own_time::DATE::VARCHAR, hour(own_time)::VARCHAR, dayname(own_time)])
            AS dimension_value,
        unnest([utc_time::DATE::VARCHAR, hour(utc_time)::VARCHAR, dayname(utc_time)]) AS utc_value,
        revenue
    FROM stamped
)
GROUP BY dimension_type, dimension_value

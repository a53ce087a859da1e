WITH observed AS (
    SELECT
        unnest(['event_name', 'currency']) AS field,
        unnest([coalesce(event_name, ''), coalesce(currency, '')]) AS category,
        parsed_ts::DATE AS event_date,
        parsed_ts::DATE < (SELECT min(event_date) + 7 FROM ${export_days}) AS in_baseline
    FROM ${export}
),
baseline AS (
    SELECT field, category, count(*) / sum(count(*)) OVER (PARTITION BY field) AS usual
    FROM observed WHERE in_baseline GROUP BY field, category
),
daily AS (
    SELECT
        field, event_date, category, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY field, event_date) AS share
    FROM observed WHERE NOT in_baseline GROUP BY field, event_date, category
),
expected AS (FROM (SELECT DISTINCT field, event_date FROM daily) JOIN baseline USING (field))
SELECT
    field,
    event_date,
    sum(n)::BIGINT AS event_count,
    sum(abs(coalesce(share, 0) - coalesce(usual, 0))) / 2 AS distance,
    count(*) - count(usual) AS new_categories
FROM daily FULL JOIN expected USING (field, event_date, category)
GROUP BY ALL

WITH stamped AS (SELECT date_trunc('hour', parsed_ts) AS hour FROM ${export})
SELECT event_hour, count(hour) AS event_count
FROM (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS event_hour FROM stamped
)
LEFT JOIN stamped ON hour = event_hour
GROUP BY event_hour

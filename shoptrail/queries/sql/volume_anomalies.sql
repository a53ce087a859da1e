SELECT
    event_date,
    count(parsed_ts) AS event_count,
    avg(event_count) OVER () AS mean_count,
    stddev_samp(event_count) OVER () AS std_count,
    coalesce(abs(event_count - mean_count) > 3 * std_count, false) AS is_anomaly
FROM ${export_days} LEFT JOIN ${export} ON parsed_ts::DATE = event_date
GROUP BY event_date

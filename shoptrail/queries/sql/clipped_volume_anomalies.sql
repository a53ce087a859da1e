WITH RECURSIVE tests AS (
    SELECT event_date, event_count, 1 AS attempt, is_anomaly FROM ${volume_anomalies}
    UNION ALL
    SELECT
        event_date,
        event_count,
        attempt + 1,
        coalesce(
            abs(event_count - avg(event_count) OVER ()) > 3 * stddev_samp(event_count) OVER (),
            false
        )
    FROM (FROM tests QUALIFY bool_or(is_anomaly) OVER ())
    WHERE NOT is_anomaly
)
SELECT
    event_date,
    event_count,
    max(attempt) FILTER (tests.is_anomaly) AS removed_in_round,
    bool_or(tests.is_anomaly) AS is_anomaly
FROM tests
GROUP BY event_date, event_count

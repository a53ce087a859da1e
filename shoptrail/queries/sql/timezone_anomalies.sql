WITH zoned AS (
    SELECT
        parsed_ts::DATE AS event_date,
        ${wall_clock:event_timestamp}::DATE AS written_date,
        ${offset_minutes:event_timestamp} AS minutes,
        CASE
            WHEN minutes IS NOT NULL THEN printf(
                '%s%02d:%02d', if(minutes < 0, '-', '+'), abs(minutes) // 60, abs(minutes) % 60
            )
            WHEN contains(event_timestamp, 'Z') THEN '+00:00'
            ELSE 'none'
        END AS utc_offset
    FROM ${export}
    WHERE parsed_ts IS NOT NULL
)
SELECT
    event_date,
    utc_offset,
    count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share,
    count(*) FILTER (written_date <> event_date) AS date_shifted_rows,
    utc_offset <> (SELECT utc_offset FROM zoned GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        AS is_unusual
FROM zoned
GROUP BY event_date, utc_offset

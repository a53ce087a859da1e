SELECT
    started::DATE AS session_date,
    channel,
    device,
    count(*) AS session_count,
    count(*) FILTER (size = 1) AS bounced_sessions,
    count(*) FILTER (converted) AS converting_sessions,
    converting_sessions / session_count AS conversion_rate,
    coalesce(sum(revenue), 0) AS total_revenue,
    avg(date_diff('second', started, ended)) AS avg_duration_seconds
FROM (
    SELECT
        min(event_ts) AS started,
        max(event_ts) AS ended,
        count(*) AS size,
        max(channel) AS channel,
        max(device_category) AS device,
        bool_or(${is_purchase}) AS converted,
        sum(revenue) FILTER (${is_purchase}) AS revenue
    FROM ${session_events}
    GROUP BY client_id, session_seq
)
GROUP BY session_date, channel, device

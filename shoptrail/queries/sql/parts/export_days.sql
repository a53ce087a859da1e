SELECT unnest(generate_series(min(parsed_ts)::DATE, max(parsed_ts)::DATE, INTERVAL 1 DAY))::DATE
    AS event_date
FROM ${export}

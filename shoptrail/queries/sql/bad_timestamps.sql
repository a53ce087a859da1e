SELECT row_id, event_timestamp
FROM ${export}
WHERE event_timestamp IS NOT NULL AND parsed_ts IS NULL

SELECT *, ${instant:event_timestamp} AS parsed_ts, ${number:value} AS amount
FROM ${export_text}

SELECT
    file_name,
    line_no,
    json_keys(doc) AS members,
    nullif(doc ->> 'event_id', '') AS event_id,
    nullif(doc ->> 'event_name', '') AS event_name,
    nullif(doc ->> 'event_timestamp', '') AS event_timestamp,
    nullif(doc ->> 'user_id', '') AS user_id,
    nullif(doc ->> 'client_id', '') AS client_id,
    nullif(doc ->> 'transaction_id', '') AS transaction_id,
    nullif(doc ->> 'value', '') AS value,
    nullif(doc ->> 'event_properties', '') AS event_properties,
    doc IS NULL AS is_malformed
FROM (
    SELECT
        *,
        CASE WHEN ${valid_json:line_text} AND regexp_matches(line_text, '^\s*\{')
        THEN line_text END AS doc
    FROM jsonl_lines
    WHERE regexp_matches(line_text, '\S')
)

WITH required AS (
    SELECT DISTINCT 'csv' AS file_format, file_name, unnest(['event_name', 'timestamp']) AS field
    FROM csv_lines
    UNION ALL
    SELECT DISTINCT 'jsonl', file_name, unnest(['event_name', 'event_timestamp']) FROM jsonl_lines
),
present AS (
    SELECT 'csv' AS file_format, file_name, unnest(fields) AS field, true AS is_found
    FROM ${csv_fields} WHERE is_header
    UNION
    SELECT 'jsonl', file_name, unnest(members), true FROM ${json_records}
)
SELECT
    file_format,
    file_name,
    field,
    is_found IS NULL AS is_missing,
    count(is_found) OVER (PARTITION BY file_format, file_name) = 2 AS required_fields_present
FROM required LEFT JOIN present USING (file_format, file_name, field)

WITH lines AS ${csv_fields},
records AS (
    SELECT
        file_name,
        header.fields AS names,
        CASE WHEN len(body.fields) = len(header.fields) THEN body.fields END AS cells
    FROM lines body JOIN lines header USING (file_name)
    WHERE header.is_header AND NOT body.is_header AND body.line <> ''
)
SELECT
    file_name,
    nullif(cells[list_position(names, 'client_id')], '') AS client_id,
    nullif(cells[list_position(names, 'page_url')], '') AS page_url,
    nullif(cells[list_position(names, 'referrer')], '') AS referrer,
    nullif(cells[list_position(names, 'timestamp')], '') AS timestamp_str,
    nullif(cells[list_position(names, 'event_name')], '') AS event_name,
    nullif(cells[list_position(names, 'event_data')], '') AS event_data,
    nullif(cells[list_position(names, 'user_agent')], '') AS user_agent,
    cells IS NULL AS is_malformed
FROM records

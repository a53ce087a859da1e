SELECT
    'value_parse_error' AS check_name,
    count(*) AS bad_rows,
    min(row_id) AS first_row_id,
    arg_min(value, row_id) AS first_value,
    'Cannot read "' || first_value || '" as a number' AS message
FROM ${export}
WHERE value IS NOT NULL AND amount IS NULL
HAVING count(*) > 0

WITH lines AS ${csv_fields}
SELECT
    file_name,
    CASE
        WHEN header.fields IS NULL THEN 'broken_header'
        WHEN body.fields IS NULL THEN 'broken_quoting'
        WHEN len(body.fields) < len(header.fields) THEN 'too_few_fields'
        WHEN len(body.fields) > len(header.fields) THEN 'too_many_fields'
    END AS defect,
    count(*) AS rejected_lines,
    min(body.line_no) AS first_line_no
FROM lines body JOIN lines header USING (file_name)
WHERE header.is_header AND NOT body.is_header AND body.line <> '' AND defect IS NOT NULL
GROUP BY file_name, defect

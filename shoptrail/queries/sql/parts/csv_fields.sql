-- Every line with its unquoted fields, which are null if its quoting is broken.
SELECT
    file_name,
    line_no,
    line,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) END AS fields
FROM (SELECT *, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS line FROM csv_lines)

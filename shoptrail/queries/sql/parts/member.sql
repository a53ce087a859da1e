-- A scalar top-level member of the column doc, as text.
CASE WHEN json_type(doc, '$.$1') NOT IN ('OBJECT', 'ARRAY')
THEN json_extract_string(doc, '$.$1') END

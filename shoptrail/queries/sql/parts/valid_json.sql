-- DuckDB also accepts trailing commas, NaN and infinity, so those are looked for outside strings.
json_valid($1) AND NOT regexp_matches(
    regexp_replace($1, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|(?i:nan|inf)'
)

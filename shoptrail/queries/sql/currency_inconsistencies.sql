SELECT
    transaction_id,
    count(*) AS event_rows,
    coalesce(string_agg(DISTINCT code, ',' ORDER BY code), '') AS currencies,
    count(DISTINCT code) > 1 AS is_mixed,
    count(*) - count(stated) AS missing_rows,
    count(stated) - count(code) AS invalid_rows
FROM (
    SELECT
        transaction_id,
        nullif(trim(currency, ' '), '') AS stated,
        CASE WHEN regexp_full_match(stated, '[A-Za-z]{3}') THEN upper(stated) END AS code
    FROM flat_events
    WHERE transaction_id <> ''
)
GROUP BY transaction_id
HAVING is_mixed OR count(code) < count(*)

-- The date and clock of readable time text, without its offset.
CASE WHEN regexp_full_match(
    $1,
    ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
        || '(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))?)? *'
) THEN try_cast(regexp_extract($1, '\d{4}-\d\d-\d\d([T ][\d:]{8}(\.\d{1,6})?)?') AS TIMESTAMP) END

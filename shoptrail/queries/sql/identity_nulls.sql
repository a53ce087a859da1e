SELECT
    count(*) - count(user_id) AS user_id_nulls,
    count(*) - count(client_id) AS client_id_nulls,
    count(*) - count(coalesce(user_id, client_id)) AS anonymous_rows
FROM ${export_text}

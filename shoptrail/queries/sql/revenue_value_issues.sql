SELECT
    row_id,
    CASE WHEN amount = 0 THEN 'zero' WHEN amount < 0 THEN 'negative' ELSE 'nan' END AS issue,
    amount
FROM ${export}
WHERE (amount > 0) IS NOT TRUE

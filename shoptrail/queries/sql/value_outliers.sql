WITH purchases AS (
    SELECT row_id, nullif(upper(trim(currency, ' ')), '') AS currency_code, amount
    FROM ${export}
    WHERE ${is_audit_purchase} AND amount IS NOT NULL
),
quartiles AS (
    SELECT
        currency_code AS code,
        list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
        list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM purchases GROUP BY code
)
SELECT row_id, currency_code, amount, q1, q3, if(amount < q1, 'low', 'high') AS side
FROM purchases JOIN quartiles ON currency_code IS NOT DISTINCT FROM code
WHERE amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)

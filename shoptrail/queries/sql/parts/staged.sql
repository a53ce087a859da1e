SELECT *, ${money:first_amount} AS revenue_val, ${money:total} AS total_val
FROM (
    SELECT
        *,
        ${wall_clock:timestamp_str} AS timestamp_parsed,
        list_filter(
            [${member:transaction_id}, ${member:order_id}, ${member:orderId}],
            lambda id: trim(id, ' ') <> ''
        )[1] AS transaction_id,
        ${member:total} AS total,
        coalesce(${member:revenue}, total, ${member:value}, ${member:amount}) AS first_amount
    FROM ${payloads}
)

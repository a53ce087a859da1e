WITH lines AS (
    SELECT
        *,
        ${instant:event_timestamp} AS parsed_ts,
        ${number:value} AS amount,
        count(transaction_id) OVER (PARTITION BY file_name, transaction_id) AS occurrences,
        CASE WHEN bool_or('user_id' IN members) OVER (PARTITION BY file_name)
        THEN user_id ELSE client_id END AS actor
    FROM ${json_records}
),
sequenced AS (
    SELECT
        *,
        bool_or(${is_audit_cart})
            OVER (PARTITION BY file_name, actor ORDER BY parsed_ts NULLS LAST, line_no) AS has_cart
    FROM lines
),
days AS (
    SELECT file_name, day, count(parsed_ts) AS n
    FROM (
        SELECT
            file_name,
            unnest(generate_series(min(parsed_ts)::DATE, max(parsed_ts)::DATE, INTERVAL 1 DAY))
                AS day
        FROM lines GROUP BY file_name
    )
    LEFT JOIN (SELECT *, date_trunc('day', parsed_ts) AS day FROM lines) USING (file_name, day)
    GROUP BY ALL
),
anomalies AS (
    FROM days
    WINDOW file AS (PARTITION BY file_name)
    QUALIFY abs(n - avg(n) OVER file) > 3 * stddev_samp(n) OVER file
),
files AS (
    SELECT
        file_name,
        count(members) AS records,
        count(*) FILTER (is_malformed) AS rejected_lines,
        concat_ws(
            ',',
            CASE WHEN bool_or('event_name' IN members) IS NOT TRUE THEN 'event_name' END,
            CASE WHEN bool_or('event_timestamp' IN members) IS NOT TRUE THEN 'event_timestamp' END
        ) AS missing_fields,
        CASE WHEN bool_or('event_timestamp' IN members)
        THEN count(event_timestamp) - count(parsed_ts) END AS bad_timestamp_rows,
        count(*) FILTER (occurrences > 1) AS duplicate_transaction_rows,
        count(actor) FILTER (${is_audit_purchase} AND NOT has_cart) AS sequence_issue_rows,
        count(*) FILTER (NOT ${valid_json:event_properties}) AS malformed_json_rows,
        CASE WHEN bool_or('value' IN members) THEN records - count(amount) END AS nan_values,
        CASE WHEN bool_or('value' IN members) THEN count(*) FILTER (amount < 0) END
            AS negative_values,
        (SELECT count(*) FROM anomalies a WHERE a.file_name = names.file_name) AS anomalous_days
    FROM (SELECT DISTINCT file_name FROM jsonl_lines) names LEFT JOIN sequenced USING (file_name)
    GROUP BY names.file_name
)
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN missing_fields <> '' THEN 'required_fields_missing' END,
        CASE WHEN duplicate_transaction_rows > 0 THEN 'duplicate_transactions' END,
        CASE WHEN nan_values > 0 THEN 'revenue_has_nulls' END,
        CASE WHEN negative_values > 0 THEN 'negative_revenue' END,
        CASE WHEN anomalous_days > 0 THEN 'volume_anomalies' END
    ) AS fail_reasons,
    fail_reasons <> '' AS failed
FROM files

SELECT
    row_id,
    client_id,
    page_url,
    referrer,
    ${instant:timestamp_str} AS event_ts,
    event_name,
    ${member:transaction_id} AS transaction_id,
    ${number:revenue_text} AS revenue,
    ${member:product_id} AS product_id,
    user_agent,
    list_filter(pieces, lambda piece: piece ILIKE 'utm_source=%')[1] AS utm_source_param,
    regexp_replace(utm_source_param, '^[^=]*=', '') AS utm_source,
    CASE
        WHEN utm_source IS NOT NULL THEN lower(utm_source)
        WHEN coalesce(trim(referrer, ' '), '') = '' THEN 'direct'
        WHEN regexp_matches(lower(referrer), 'google|bing|yahoo|duckduckgo') THEN 'organic_search'
        WHEN regexp_matches(lower(referrer), 'facebook|instagram|t\.co|twitter|linkedin|pinterest')
            THEN 'social'
        ELSE 'referral'
    END AS channel,
    CASE
        WHEN regexp_matches(lower(user_agent), 'mobile|iphone|android') THEN 'mobile'
        WHEN regexp_matches(lower(user_agent), 'ipad|tablet') THEN 'tablet'
        ELSE 'desktop'
    END AS device_category
FROM (
    SELECT
        *,
        ${member:revenue} AS revenue_text,
        string_split(regexp_extract(page_url, '(?s)\?(.*)', 1), '&') AS pieces
    FROM ${payloads}
)

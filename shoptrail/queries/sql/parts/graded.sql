-- The transactions whose revenue is graded, with their times as UTC clocks.
SELECT * REPLACE (
    transaction_time AT TIME ZONE 'UTC' AS transaction_time,
    received_at AT TIME ZONE 'UTC' AS received_at
)
FROM transaction_feed

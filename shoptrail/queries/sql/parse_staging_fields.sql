SELECT row_id, timestamp_parsed, transaction_id, revenue_val FROM ${staged}

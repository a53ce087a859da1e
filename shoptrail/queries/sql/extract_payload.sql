SELECT row_id, transaction_id, revenue, product_id FROM ${enrich_events}

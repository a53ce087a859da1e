coalesce(lower(event_name) IN ('purchase', 'transaction', 'order_complete'), false)

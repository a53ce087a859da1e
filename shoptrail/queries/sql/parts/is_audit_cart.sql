coalesce(lower(event_name) IN ('add_to_cart', 'add_to_cart_item', 'add_to_cart_event'), false)

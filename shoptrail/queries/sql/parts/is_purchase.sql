coalesce(regexp_matches(lower(event_name), '(?s)checkout.completed|purchase|order.complete'), false)

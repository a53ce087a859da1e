${is_purchase} OR coalesce(contains(lower(event_name), 'checkout'), false)

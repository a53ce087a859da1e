SELECT currency, count(*) AS event_count FROM flat_events WHERE currency <> '' GROUP BY currency

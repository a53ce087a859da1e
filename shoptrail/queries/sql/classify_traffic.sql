SELECT row_id, utm_source_param, utm_source, channel, device_category FROM ${enrich_events}

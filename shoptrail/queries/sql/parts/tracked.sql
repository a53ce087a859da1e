FROM raw_events

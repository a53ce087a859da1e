SELECT row_number() OVER () AS row_id, * FROM ${read_events_csv} WHERE NOT is_malformed

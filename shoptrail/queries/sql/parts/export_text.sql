SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id)), '') FROM flat_events

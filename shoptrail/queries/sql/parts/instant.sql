${wall_clock:$1} - to_minutes(coalesce(${offset_minutes:$1}, 0))

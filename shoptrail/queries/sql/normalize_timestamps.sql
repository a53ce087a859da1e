SELECT row_id, parsed_ts FROM ${export}

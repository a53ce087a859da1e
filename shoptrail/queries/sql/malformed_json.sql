SELECT row_id, event_properties FROM ${export_text} WHERE NOT ${valid_json:event_properties}

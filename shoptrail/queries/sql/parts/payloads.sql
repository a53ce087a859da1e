SELECT *, CASE WHEN ${valid_json:event_data} THEN event_data END AS doc FROM ${tracked}

SELECT * EXCLUDE (line_id, batch_id, received_at, value, is_object), {{hour_key}} FROM ({{parsed_lines}})

SELECT line_id, CAST(length(value) AS INTEGER) AS length FROM reading_lines

SELECT 'file' AS label, line_id, source_file, line_no, value FROM reading_lines

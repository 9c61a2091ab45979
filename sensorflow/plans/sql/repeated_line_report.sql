SELECT value, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM reading_lines GROUP BY value HAVING count(*) > 1

SELECT source_file, token, count(*) AS count
FROM (SELECT source_file, unnest(string_split(value, '')) AS token FROM text_lines)
GROUP BY source_file, token

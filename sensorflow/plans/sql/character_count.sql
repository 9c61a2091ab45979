SELECT token, count(*) AS count
FROM (SELECT unnest(string_split(value, '')) AS token FROM text_lines)
GROUP BY token

WITH c AS (
    SELECT token, count(*) AS count
    FROM (SELECT unnest(string_split(value, '')) AS token FROM text_lines) GROUP BY token
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, token ASC) AS INTEGER) AS rank, token, count
FROM c ORDER BY count DESC, token ASC LIMIT 20

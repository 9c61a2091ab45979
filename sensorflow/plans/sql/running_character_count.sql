WITH t AS (
    SELECT line_id, generate_subscripts(string_split(value, ''), 1) - 1 AS pos,
           unnest(string_split(value, '')) AS token
    FROM text_lines
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, token,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS running_count
FROM t

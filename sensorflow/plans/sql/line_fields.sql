WITH f AS (
    SELECT line_id,
           CASE WHEN value = '' THEN ['']
                WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
    FROM reading_lines
)
SELECT line_id, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS pos, unnest(fields) AS field FROM f

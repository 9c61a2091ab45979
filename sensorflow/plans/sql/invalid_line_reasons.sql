WITH f AS (
    SELECT line_id,
           CASE WHEN value = '' THEN ['']
                WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
    FROM reading_lines
), p AS (
    SELECT line_id, len(fields) AS nf, fields[2] AS f2,
           regexp_replace(fields[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS f3
    FROM f
), r AS (
    SELECT line_id,
           CASE WHEN nf < 3 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') OR TRY_CAST(f2 AS BIGINT) IS NULL THEN 'bad_timestamp'
                WHEN NOT regexp_full_match(f3, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                    THEN 'bad_temperature'
           END AS reason
    FROM p
)
SELECT reason, count(*) AS lines, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM r WHERE reason IS NOT NULL GROUP BY reason

WITH f AS (
    SELECT line_id,
           CASE WHEN value = '' THEN ['']
                WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
    FROM reading_lines
), p AS (
    SELECT line_id, fields[1] AS f1, fields[2] AS f2,
           regexp_replace(fields[3], '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS f3, len(fields) AS nf
    FROM f
), v AS (
    SELECT line_id, f1 AS id,
           CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS timestamp,
           CASE WHEN regexp_full_match(f3, '[+-]?NaN') THEN 'NaN'::DOUBLE
                WHEN regexp_full_match(f3, '[+]?Infinity') THEN 'Infinity'::DOUBLE
                WHEN f3 = '-Infinity' THEN '-Infinity'::DOUBLE
                WHEN regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(f3 AS DOUBLE) END AS temperature,
           nf
    FROM p
)
SELECT line_id, id, timestamp, temperature FROM v
WHERE nf >= 3 AND timestamp IS NOT NULL AND temperature IS NOT NULL

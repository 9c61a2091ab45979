WITH t AS (
    SELECT seq, id, timestamp, temperature, CAST(floor(timestamp / 3600000.0) AS BIGINT) AS h
    FROM readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, h ORDER BY temperature DESC, seq ASC) AS rk FROM t
)
SELECT id, make_timestamp(h * 3600000000) AS hour_start, seq AS best_seq, timestamp, temperature
FROM ranked WHERE rk = 1

WITH t AS (
    SELECT id, temperature, CAST(floor(timestamp / 60000.0) AS BIGINT) * 60000 AS start_ms
    FROM readings WHERE timestamp IS NOT NULL
)
SELECT id, make_timestamp(start_ms * 1000) AS window_start, count(*) AS rows, count(temperature) AS count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM t GROUP BY id, start_ms

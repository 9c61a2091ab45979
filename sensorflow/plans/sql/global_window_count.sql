WITH t AS (SELECT CAST(floor(epoch_us(received_at) / 60000000.0) AS BIGINT) * 60000000 AS s FROM readings)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, count(*) AS count
FROM t GROUP BY s

WITH t AS (SELECT id, epoch_us(received_at) AS us FROM readings)
SELECT id, (CAST(floor(us / 15000000.0) AS BIGINT) + 1) * 15000 AS window_end_ms, count(*) AS count
FROM t GROUP BY ALL

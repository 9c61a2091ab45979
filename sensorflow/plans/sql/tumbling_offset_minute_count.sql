WITH t AS (SELECT id, epoch_us(received_at) AS us FROM readings),
b AS (SELECT id, CAST(floor((us - 15000000) / 60000000.0) AS BIGINT) * 60000000 + 15000000 AS s FROM t)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, count(*) AS count
FROM b GROUP BY id, s

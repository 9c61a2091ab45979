WITH t AS (SELECT id, CAST(floor(epoch_us(received_at) / 15000000.0) AS BIGINT) * 15000000 AS s FROM readings),
w AS (SELECT id, s AS start FROM t UNION ALL SELECT id, s - 15000000 AS start FROM t)
SELECT id, make_timestamp(start) AS window_start, make_timestamp(start + 30000000) AS window_end,
       count(*) AS count
FROM w GROUP BY id, start

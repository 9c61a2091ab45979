WITH t AS (
    SELECT id, received_at, epoch_us(received_at) // 1000 - timestamp AS delay_ms FROM readings
)
SELECT id, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE delay_ms > 3000) AS late, max(delay_ms) AS max_delay_ms
FROM t GROUP BY ALL

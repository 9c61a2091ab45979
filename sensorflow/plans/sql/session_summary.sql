WITH t AS (
    SELECT id, seq, temperature, epoch_us(received_at) AS us,
           lag(epoch_us(received_at)) OVER (PARTITION BY id ORDER BY received_at, seq) AS prev_us
    FROM readings
), f AS (
    SELECT *, sum(CASE WHEN prev_us IS NULL OR us - prev_us > 60000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY us, seq ROWS UNBOUNDED PRECEDING) AS sid
    FROM t
)
SELECT id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 60000000) AS session_end,
       count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM f GROUP BY id, sid

SELECT seq, id, timestamp,
       max(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM readings

SELECT id, date_trunc('hour', received_at) AS hour_start, seq, temperature, previous_temperature, jump,
       count(*) OVER (PARTITION BY id, date_trunc('hour', received_at)) AS jumps_in_hour
FROM (SELECT *, CASE WHEN isinf(temperature) AND temperature = previous_temperature THEN 0
                     ELSE temperature - previous_temperature END AS jump
      FROM (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous_temperature
            FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)))
WHERE abs(jump) > 5

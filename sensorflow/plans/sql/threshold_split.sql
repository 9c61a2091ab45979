SELECT seq, id, timestamp, temperature,
       CASE WHEN temperature > 30.0 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS route
FROM readings

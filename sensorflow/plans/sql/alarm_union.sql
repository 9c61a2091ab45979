SELECT seq, id, timestamp, temperature FROM readings
WHERE temperature > 30.0 AND NOT isnan(temperature)
UNION ALL
SELECT seq, id, timestamp, temperature FROM readings
WHERE NOT coalesce(temperature > 30.0 AND NOT isnan(temperature), false)

SELECT id, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE temperature > 30.0 AND NOT isnan(temperature)) AS high,
       count(*) FILTER (WHERE temperature > 30.0 AND NOT isnan(temperature)) / count(*) AS share
FROM readings GROUP BY ALL

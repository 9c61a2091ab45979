-- Every window of 24 hours that ends at a quarter of an hour, by joining readings to the windows that hold them.
WITH rows AS (
  SELECT id, received_at, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
         time_bucket(INTERVAL 15 MINUTE, received_at) + INTERVAL 15 MINUTE AS first_end
  FROM readings
)
SELECT id, first_end + i * INTERVAL 15 MINUTE AS window_end, count(*) AS readings, count(*) FILTER (t > 30.0) AS high,
       min(t) AS lowest, max(t) AS highest, avg(t) AS mean
FROM rows, range(96) r(i)
GROUP BY ALL

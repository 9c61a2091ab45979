WITH hours AS (
  SELECT id, unnest(generate_series(min(date_trunc('hour', received_at)), max(date_trunc('hour', received_at)), INTERVAL 1 HOUR)) AS hour_start
  FROM readings GROUP BY id),
known AS (
  SELECT id, date_trunc('hour', received_at) AS hour_start, count(*) AS readings,
         avg(temperature) FILTER (NOT isnan(temperature)) AS mean_temperature,
         (max(struct_pack(a := received_at, s := seq, t := temperature)) FILTER (temperature IS NOT NULL AND NOT isnan(temperature))).t AS latest
  FROM readings GROUP BY ALL)
SELECT h.id, h.hour_start, coalesce(readings, 0) AS readings, mean_temperature,
       last_value(latest IGNORE NULLS) OVER (PARTITION BY h.id ORDER BY h.hour_start) AS last_temperature
FROM hours h LEFT JOIN known k ON h.id IS NOT DISTINCT FROM k.id AND h.hour_start = k.hour_start

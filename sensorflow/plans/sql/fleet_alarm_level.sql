-- Every sensor's changes of state, added up over all moments.
WITH measured AS (
  SELECT id, received_at, seq, CASE WHEN temperature > 30.0 THEN 1 ELSE 0 END AS high
  FROM readings WHERE id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
), steps AS (
  SELECT received_at, high - coalesce(lag(high) OVER (PARTITION BY id ORDER BY received_at, seq), 0) AS step FROM measured
), moments AS (
  SELECT received_at AS changed_at, sum(step) AS step FROM steps GROUP BY ALL
)
SELECT changed_at, CAST(sum(step) OVER (ORDER BY changed_at) AS BIGINT) AS in_alarm FROM moments WHERE step <> 0

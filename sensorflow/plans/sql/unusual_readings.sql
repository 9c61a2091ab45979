-- Distance from the median of the sensor's temperatures at the same hour of the day, against the median distance.
WITH d AS (
  SELECT seq, id, CAST(extract(hour FROM received_at) AS INTEGER) AS hour_of_day, temperature
  FROM readings WHERE isfinite(temperature)
), m AS (
  SELECT *, median(temperature) OVER (PARTITION BY id, hour_of_day) AS usual FROM d
), s AS (
  SELECT *, median(abs(temperature - usual)) OVER (PARTITION BY id, hour_of_day) AS spread FROM m
)
SELECT seq, id, hour_of_day, temperature, usual, spread FROM s WHERE 0.6745 * abs(temperature - usual) > 3.5 * spread

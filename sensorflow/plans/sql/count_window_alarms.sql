WITH r AS (SELECT id, seq, temperature FROM readings WHERE temperature IS NOT NULL),
w AS (
    SELECT id, seq,
           row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
           avg(temperature) OVER (PARTITION BY id ORDER BY seq
                                  ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS mean_temperature
    FROM r
)
SELECT id, seq, n, mean_temperature FROM w
WHERE n % 2 = 0 AND mean_temperature > 30.0 AND NOT isnan(mean_temperature)

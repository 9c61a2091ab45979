SELECT id, count(temperature) AS n, avg(temperature) AS mean_temperature FROM readings GROUP BY id

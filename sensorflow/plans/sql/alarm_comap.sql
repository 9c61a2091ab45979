SELECT seq, id,
       CASE WHEN temperature > 30.0 AND NOT isnan(temperature) THEN temperature END AS temperature,
       CASE WHEN temperature > 30.0 AND NOT isnan(temperature) THEN '高温报警' ELSE '正常' END AS status
FROM readings

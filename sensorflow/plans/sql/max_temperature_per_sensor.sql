WITH k AS (SELECT id, max(seq) AS last_seq, max(temperature) AS max_temperature FROM readings GROUP BY id)
SELECT k.id, r.timestamp AS last_timestamp, k.max_temperature
FROM k JOIN readings r ON r.seq = k.last_seq

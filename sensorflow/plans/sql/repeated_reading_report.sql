SELECT id, timestamp, temperature, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM readings GROUP BY id, timestamp, temperature HAVING count(*) > 1

WITH k AS (SELECT id, max(seq) AS last_seq FROM readings GROUP BY id)
SELECT k.id, r.seq, r.timestamp, r.temperature
FROM k JOIN readings r ON r.seq = k.last_seq

WITH peaks AS (
    SELECT id, max(temperature) AS peak FROM readings GROUP BY id
), first_at AS (
    SELECT id, temperature, min(seq) AS best_seq
    FROM readings WHERE temperature IS NOT NULL GROUP BY id, temperature
)
SELECT p.id, f.best_seq, r.timestamp, r.temperature
FROM peaks p
LEFT JOIN first_at f ON p.id IS NOT DISTINCT FROM f.id AND p.peak = f.temperature
LEFT JOIN readings r ON r.seq = f.best_seq

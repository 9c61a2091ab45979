SELECT id, seq AS last_seq, timestamp AS last_timestamp, temperature AS last_temperature,
       received_at AS gap_start, gap_end, gap_us / 1e6 AS gap_seconds
FROM (SELECT *, epoch_us(coalesce(gap_end, (SELECT max(received_at) FROM readings))) - epoch_us(received_at) AS gap_us
      FROM (SELECT *, lead(received_at) OVER (PARTITION BY id ORDER BY received_at, seq) AS gap_end FROM readings))
WHERE gap_us > 600000000

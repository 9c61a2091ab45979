WITH known AS (
  SELECT *, temperature > 30 AS high, lead(received_at) OVER w AS next_at,
         row_number() OVER w - row_number() OVER (PARTITION BY id, temperature > 30 ORDER BY seq) AS run
  FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
  WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(received_at, seq) AS started_at,
       (max(struct_pack(seq := seq, next_at := next_at))).next_at AS cleared_at, count(*) AS readings,
       max(temperature) AS peak_temperature, -(max(struct_pack(t := temperature, s := -seq))).s AS peak_seq
FROM known WHERE high GROUP BY id, run

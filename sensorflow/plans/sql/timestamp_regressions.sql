WITH p AS (
    SELECT seq, id, timestamp,
           max(timestamp) OVER (PARTITION BY id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_timestamp
    FROM readings
)
SELECT seq, id, timestamp, prior_max_timestamp FROM p WHERE timestamp < prior_max_timestamp

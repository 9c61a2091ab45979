SELECT token, count(*) AS count
FROM (
    SELECT unnest(regexp_split_to_array(value,
        '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))
        AS token
    FROM text_lines
)
WHERE token <> ''
GROUP BY token

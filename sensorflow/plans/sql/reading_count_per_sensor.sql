SELECT id, count(*) AS readings FROM readings GROUP BY id

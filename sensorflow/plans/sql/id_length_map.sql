SELECT seq, id, CAST(length(id) AS INTEGER) AS id_length FROM readings

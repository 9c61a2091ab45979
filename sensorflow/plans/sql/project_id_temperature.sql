SELECT seq, id, temperature FROM readings

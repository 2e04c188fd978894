SELECT * FROM wide

SELECT * FROM obligors

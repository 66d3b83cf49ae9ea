SELECT * FROM violations

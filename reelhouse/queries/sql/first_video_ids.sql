SELECT * FROM entries WHERE pos < 10

SELECT * FROM addresses

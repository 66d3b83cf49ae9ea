SELECT * FROM detailed

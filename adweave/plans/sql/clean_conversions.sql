SELECT * FROM conv

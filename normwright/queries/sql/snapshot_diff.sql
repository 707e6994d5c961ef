SELECT * FROM compared

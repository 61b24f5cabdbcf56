SELECT * FROM dir_lookup

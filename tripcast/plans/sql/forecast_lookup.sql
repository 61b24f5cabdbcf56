SELECT * FROM fc_lookup

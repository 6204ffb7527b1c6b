SELECT * EXCLUDE (first_row) FROM ($points)

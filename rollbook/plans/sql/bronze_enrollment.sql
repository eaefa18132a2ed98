SELECT * EXCLUDE (sheet_row, landed_at, lacks_cell) FROM bronze

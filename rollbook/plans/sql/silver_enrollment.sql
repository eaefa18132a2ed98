SELECT * EXCLUDE (source_file_path, sheet_row, landed_at, folder) FROM silver

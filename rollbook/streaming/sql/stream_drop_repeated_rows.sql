SELECT DISTINCT source_file_path, * EXCLUDE (source_file_path, sheet_row, landed_at, lacks_cell)
FROM bronze

SELECT source_file_path, filename, year, term FROM files

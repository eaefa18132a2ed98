SELECT year, term,
       count(DISTINCT source_file_path) AS snapshot_files,
       count(DISTINCT folder) AS series_count,
       sum(Total)::BIGINT AS all_enrollments,
       (SELECT sum(Total)::BIGINT FROM current_rows
        WHERE year = windowed.year AND term = windowed.term) AS current_enrollments
FROM windowed
WHERE term <> 'Unknown'
GROUP BY year, term

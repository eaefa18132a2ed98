WITH stamped AS (
    SELECT source_file_path, regexp_extract(filename, '\d\d?\.\d\d?\.\d\d') AS stamp,
           try_strptime(regexp_replace(stamp, '(\d\d)$', '20\1'), '%m.%d.%Y')::DATE AS stamp_date
    FROM files
    WHERE term = 'Unknown' AND stamp <> ''
)
SELECT source_file_path, stamp_date, term_id, term_year AS resolved_year, term_name AS resolved_term
FROM stamped LEFT JOIN academic_terms ON stamp_date BETWEEN starts_on AND ends_on
QUALIFY row_number() OVER (PARTITION BY source_file_path ORDER BY term_id) = 1

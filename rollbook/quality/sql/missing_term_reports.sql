WITH gaps AS (
    SELECT folder, term_year AS year, term_name AS term
    FROM files JOIN academic_terms ON term_year BETWEEN 2014 AND 2026
    EXCEPT
    SELECT folder, year, term FROM silver
)
SELECT gaps.*, count(DISTINCT source_file_path) AS unknown_term_files
FROM gaps
LEFT JOIN silver
  ON silver.folder = gaps.folder AND silver.year = gaps.year AND silver.term = 'Unknown'
GROUP BY ALL

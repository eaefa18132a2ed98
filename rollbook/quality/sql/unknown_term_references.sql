SELECT source_file_path, year, term,
       CASE WHEN year = 0 THEN 'no_year' WHEN term = 'Unknown' THEN 'no_term'
            ELSE 'not_in_calendar' END AS reason,
       count(*) AS row_count, sum(Total)::BIGINT AS total_enrollments
FROM silver ANTI JOIN academic_terms ON year = term_year AND term = term_name
GROUP BY ALL

SELECT Course_ID, count(*) AS row_count, count(DISTINCT source_file_path) AS file_count,
       sum(Total)::BIGINT AS total_enrollments,
       min(nullif(year, 0)) AS first_year, max(nullif(year, 0)) AS last_year
FROM silver
WHERE Course_ID NOT IN (SELECT course_id FROM course_catalog)
GROUP BY ALL

SELECT Course_ID, Course_Title, Course_Name, Course_Department, source_file_path, year, term,
       count(*) AS row_count,
       count(*) FILTER (has_expectation_violation) AS flagged_rows,
       sum(Total)::BIGINT AS total_enrollments
FROM windowed SEMI JOIN top_courses USING (Course_ID, Course_Title, Course_Name, Course_Department)
GROUP BY ALL

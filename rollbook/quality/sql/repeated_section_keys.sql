SELECT source_file_path, Course_ID, Course_Section_Code,
       count(*) AS row_count,
       count(DISTINCT sheet_row) AS sheet_rows,
       count(DISTINCT Instructor_Full_Name) AS instructors,
       (sum(Total) - arg_min(Total, sheet_row))::BIGINT AS excess_total
FROM silver
GROUP BY ALL
HAVING row_count >= 2

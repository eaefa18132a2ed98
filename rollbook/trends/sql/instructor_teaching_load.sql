WITH teachers AS (
    SELECT DISTINCT current_rows.*, regexp_replace(piece, '^ +| +$', '', 'g') AS instructor
    FROM current_rows, unnest(string_split(Instructor_Full_Name, ';')) AS pieces(piece)
    WHERE instructor NOT IN ('', 'Unknown', 'Staff')
),
credited AS (
    SELECT *,
           greatest(Total, 0) / count(*) OVER (PARTITION BY source_file_path, sheet_row) AS credit
    FROM teachers
)
SELECT folder, instructor, year,
       count(DISTINCT (term, Course_ID, Course_Section_Code)) AS sections,
       count(DISTINCT Course_ID) AS course_ids,
       sum(credit) AS credited_enrollments
FROM credited
GROUP BY ALL

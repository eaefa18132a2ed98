-- The layers that every other SQL definition builds on.
WITH paths AS (
    SELECT source_file_path,
           max(landed_at) AS landing_time,
           regexp_extract(source_file_path, '(?s)^(.*)/', 1) AS folder,
           regexp_extract(source_file_path, '([^/]*)\.xlsx$', 1) AS filename
    FROM report_rows
    GROUP BY source_file_path
),
files AS (
    SELECT *,
           coalesce(
               TRY_CAST(regexp_extract(filename, '_((19|20)\d\d)', 1) AS INTEGER),
               2000 + TRY_CAST(regexp_extract(filename, '\d\d?\.\d\d?\.(\d\d)', 1) AS INTEGER)
           ) AS year,
           CASE WHEN regexp_matches(filename, '[fF]all') THEN 'Fall'
                WHEN regexp_matches(filename, '[sS]pring') THEN 'Spring'
                ELSE 'Unknown' END AS term
    FROM paths
),
bronze AS (
    SELECT _c0 AS Course_ID, _c1 AS Course_Title, _c2 AS Course_Name, _c3 AS Course_Section_Code,
           _c4 AS Course_Department, _c5 AS Instructor_Full_Name,
           _c6 AS UGrad, _c7 AS Grad, _c8 AS NonDegree, _c9 AS XReg, _c10 AS VUS,
           _c11 AS Employee, _c12 AS Withdraw, _c13 AS Total,
           source_file_path, sheet_row, landed_at,
           _c2 || _c3 || _c4 || _c5 || _c6 || _c7 || _c8 || _c9 || _c10 || _c11 || _c12 || _c13
               IS NULL AS lacks_cell
    FROM report_rows
    WHERE NOT regexp_matches(_c0, 'Class Enrollment Summary|Time run:')
      AND NOT regexp_matches(_c0, '^Course ID$|^Grand Total|^and$')
      AND NOT regexp_matches(_c1, 'Class Acad Career Code|Rows 1 -')
),
silver AS (
    SELECT coalesce(COLUMNS('^(Course|Instructor)_'), 'Unknown'),
           coalesce(TRY_CAST(regexp_extract(
               COLUMNS('^(UGrad|Grad|NonDegree|XReg|VUS|Employee|Withdraw|Total)$'),
               '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1) AS INTEGER), 0),
           coalesce(year, 0) AS year,
           term,
           lacks_cell OR files.year IS NULL AS has_expectation_violation,
           source_file_path, sheet_row, landed_at, folder
    FROM bronze JOIN files USING (source_file_path)
),
silver_once AS (
    SELECT DISTINCT * FROM silver
),
windowed AS (
    SELECT * FROM silver WHERE year BETWEEN 2014 AND 2026
),
top_courses AS (
    SELECT Course_ID, Course_Title, Course_Name, Course_Department,
           sum(Total)::BIGINT AS total_enrollments
    FROM windowed
    GROUP BY ALL
    ORDER BY total_enrollments DESC, Course_ID, Course_Title, Course_Name, Course_Department
    LIMIT 5
),
tested AS (
    SELECT *, list_filter([
        CASE WHEN has_expectation_violation THEN 'complete' END,
        CASE WHEN least(UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw, Total) < 0
               OR greatest(UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw, Total) > 5000
             THEN 'counts_in_range' END,
        CASE WHEN Course_ID NOT IN (SELECT course_id FROM course_catalog) THEN 'known_course' END,
        CASE WHEN NOT EXISTS (FROM academic_terms WHERE term_year = year AND term_name = term)
             THEN 'known_term' END
    ], lambda name: name IS NOT NULL) AS failures
    FROM silver
),
snapshots AS (
    SELECT *,
           lag(source_file_path) OVER series AS previous_path,
           lead(source_file_path) OVER series IS NULL AS is_last
    FROM files
    WHERE year IS NOT NULL AND term <> 'Unknown'
      AND source_file_path IN (SELECT source_file_path FROM bronze)
    WINDOW series AS (PARTITION BY folder, year, term ORDER BY landing_time, source_file_path)
),
current_rows AS (
    SELECT DISTINCT * FROM windowed
    WHERE source_file_path IN (SELECT source_file_path FROM snapshots WHERE is_last)
),
layouts AS (
    SELECT source_file_path,
           list_transform(list_value(*COLUMNS('^_c')), lambda cell: lower(trim(cell, ' '))) AS seen,
           ['course id', 'course title', 'course name', 'course section code', 'course department',
            'instructor full name', 'ugrad', 'grad', 'nondegree', 'xreg', 'vus', 'employee',
            'withdraw', 'total'] AS usual,
           list_transform(usual, lambda heading, i: coalesce(
               list_position(seen, heading), if(list_contains(usual, seen[i]), NULL, i))) AS places
    FROM report_rows
    WHERE translate(_c0, 'COURSEID', 'courseid') = 'course id'
    QUALIFY row_number() OVER (PARTITION BY source_file_path ORDER BY sheet_row) = 1
),
realigned AS (
    SELECT source_file_path, sheet_row,
           coalesce(places, range(1, 15)) IS DISTINCT FROM range(1, 15) AS is_moved,
           list_transform(coalesce(places, range(1, 15)), lambda place: [
               Course_ID, Course_Title, Course_Name, Course_Section_Code, Course_Department,
               Instructor_Full_Name, UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw, Total
           ][place]) AS cells
    FROM bronze LEFT JOIN layouts USING (source_file_path)
)

WITH headers AS (
    SELECT source_file_path, sheet_row AS header_row, list_value(*COLUMNS('^_c')) AS cells,
           ['Course ID', 'Course Title', 'Course Name', 'Course Section Code', 'Course Department',
            'Instructor Full Name', 'UGrad', 'Grad', 'NonDegree', 'XReg', 'VUS', 'Employee',
            'Withdraw', 'Total'] AS expected
    FROM report_rows
    WHERE translate(_c0, 'COURSEID', 'courseid') = 'course id'
    QUALIFY row_number() OVER (PARTITION BY source_file_path ORDER BY sheet_row) = 1
),
compared AS (
    SELECT *, list_filter(expected, lambda text, i: cells[i] IS DISTINCT FROM text) AS wrong
    FROM headers
)
SELECT source_file_path,
       CASE WHEN wrong IS NULL THEN 'missing'
            WHEN wrong = [] THEN 'ok'
            ELSE 'changed' END AS status,
       header_row, len(wrong)::INTEGER AS wrong_cells, wrong[1] AS first_wrong
FROM files LEFT JOIN compared USING (source_file_path)

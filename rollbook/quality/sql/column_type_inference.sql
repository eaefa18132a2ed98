WITH cells AS (
    SELECT source_file_path, column_name, cell, regexp_full_match(cell, '[+-]?\d+') AS is_whole
    FROM bronze
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        Course_ID, Course_Title, Course_Name, Course_Section_Code, Course_Department,
        Instructor_Full_Name, UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw, Total))
)
SELECT source_file_path, column_name,
       CASE count(cell)
           WHEN 0 THEN 'void'
           WHEN count(TRY_CAST(cell AS INTEGER)) FILTER (is_whole) THEN 'int'
           WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
               THEN 'double'
           ELSE 'string' END AS inferred_type,
       count(*) - count(cell) AS null_cells
FROM cells
GROUP BY source_file_path, column_name

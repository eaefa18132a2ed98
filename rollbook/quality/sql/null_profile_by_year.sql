WITH cells AS (
    SELECT file_year, source_file_path, column_name, cell
    FROM (
        SELECT bronze.*, coalesce(files.year, 0) AS file_year, files.year::VARCHAR AS year, term
        FROM bronze JOIN files USING (source_file_path)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        Course_ID, Course_Title, Course_Name, Course_Section_Code, Course_Department,
        Instructor_Full_Name, UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw, Total,
        year, term))
)
SELECT file_year AS year, column_name,
       count(*) AS bronze_rows,
       count(*) - count(cell) AS null_rows,
       count(DISTINCT source_file_path) FILTER (cell IS NULL) AS files_affected,
       null_rows / bronze_rows AS null_share
FROM cells
GROUP BY file_year, column_name

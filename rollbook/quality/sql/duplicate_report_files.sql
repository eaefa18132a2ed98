WITH distinct_rows AS (
    SELECT DISTINCT source_file_path,
           to_json([Course_ID, Course_Title, Course_Name, Course_Section_Code, Course_Department,
                    Instructor_Full_Name, UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw,
                    Total])::VARCHAR AS cells
    FROM bronze
),
contents AS (
    SELECT source_file_path, list(cells ORDER BY cells) AS content FROM distinct_rows GROUP BY ALL
)
SELECT source_file_path,
       first_value(source_file_path) OVER (
           PARTITION BY content ORDER BY landing_time, source_file_path
       ) AS original_path,
       count(*) OVER (PARTITION BY content) AS group_files,
       len(content) AS distinct_rows
FROM contents JOIN files USING (source_file_path)
QUALIFY source_file_path <> original_path

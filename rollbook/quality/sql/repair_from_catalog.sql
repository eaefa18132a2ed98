SELECT DISTINCT source_file_path, sheet_row, bronze.Course_ID,
       coalesce(bronze.Course_Name, listed.course_name) AS Course_Name,
       coalesce(bronze.Course_Department, unit_name) AS Course_Department,
       (bronze.Course_Name IS NULL AND listed.course_name IS NOT NULL)::INTEGER
           + (bronze.Course_Department IS NULL AND unit_name IS NOT NULL)::INTEGER AS cells_filled,
       coalesce(bronze.Course_Name, listed.course_name) IS NOT NULL
           AND coalesce(bronze.Course_Department, unit_name) IS NOT NULL AS is_repaired
FROM bronze
LEFT JOIN course_catalog AS listed ON listed.course_id = bronze.Course_ID
LEFT JOIN academic_units USING (unit_id)
WHERE bronze.Course_Name IS NULL OR bronze.Course_Department IS NULL

-- Without detected_at, which is the time of processing.
SELECT bronze.* EXCLUDE (source_file_path, sheet_row, landed_at, lacks_cell),
       year, term, source_file_path, filename,
       UGrad IS NULL AS ugrad_is_null,
       Grad IS NULL AS grad_is_null,
       NonDegree IS NULL AS nondegree_is_null,
       XReg IS NULL AS xreg_is_null,
       VUS IS NULL AS vus_is_null,
       Employee IS NULL AS employee_is_null,
       Withdraw IS NULL AS withdraw_is_null,
       Total IS NULL AS total_is_null,
       year IS NULL AS year_is_null,
       term IS NULL AS term_is_null,
       Course_ID IS NULL AS course_id_is_null,
       Course_Title IS NULL AS course_title_is_null,
       Course_Name IS NULL AS course_name_is_null,
       Course_Section_Code IS NULL AS course_section_code_is_null,
       Course_Department IS NULL AS course_department_is_null,
       Instructor_Full_Name IS NULL AS instructor_full_name_is_null
FROM bronze JOIN files USING (source_file_path)
WHERE lacks_cell OR year IS NULL

WITH stamped AS (
    SELECT source_file_path, term_year, term_name
    FROM files
    JOIN academic_terms ON try_strptime(regexp_replace(
        regexp_extract(filename, '\d\d?\.\d\d?\.\d\d'), '(\d\d)$', '20\1'
    ), '%m.%d.%Y')::DATE BETWEEN starts_on AND ends_on
    WHERE term = 'Unknown'
    QUALIFY row_number() OVER (PARTITION BY source_file_path ORDER BY term_id) = 1
),
described AS (
    SELECT DISTINCT source_file_path, sheet_row,
           coalesce(bronze.Course_Name, listed.course_name) AS name,
           coalesce(Course_Department, unit_name) AS department,
           name || department || Course_Section_Code || Instructor_Full_Name || UGrad || Grad
               || NonDegree || XReg || VUS || Employee || Withdraw || Total IS NULL AS still_lacks
    FROM bronze
    LEFT JOIN course_catalog AS listed ON listed.course_id = bronze.Course_ID
    LEFT JOIN academic_units USING (unit_id)
),
mended AS (
    SELECT source_file_path, sheet_row, Course_ID,
           coalesce(name, 'Unknown') AS Course_Name,
           coalesce(department, 'Unknown') AS Course_Department,
           coalesce(term_year, year) AS year, coalesce(term_name, term) AS term,
           Total, failures, still_lacks
    FROM tested
    JOIN described USING (source_file_path, sheet_row)
    LEFT JOIN stamped USING (source_file_path)
    WHERE len(failures) > 0
),
retested AS (
    SELECT * EXCLUDE (failures, still_lacks), array_to_string(failures, ',') AS failed_before,
           concat_ws(',',
               CASE WHEN still_lacks OR year = 0 THEN 'complete' END,
               CASE WHEN list_contains(failures, 'counts_in_range') THEN 'counts_in_range' END,
               CASE WHEN list_contains(failures, 'known_course') THEN 'known_course' END,
               CASE WHEN NOT EXISTS (
                   FROM academic_terms WHERE term_year = year AND term_name = term
               ) THEN 'known_term' END) AS failed_after
    FROM mended
)
SELECT *, if(failed_after = '', 'accepted', 'quarantine') AS destination FROM retested

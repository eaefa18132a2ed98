WITH contents AS (
    SELECT source_file_path, list_sort(list(DISTINCT to_json([
               Course_ID, Course_Title, Course_Name, Course_Section_Code, Course_Department,
               Instructor_Full_Name, UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw, Total
           ])::VARCHAR)) AS content
    FROM bronze
    GROUP BY source_file_path
),
originals AS (
    SELECT *, try_strptime(regexp_replace(
               regexp_extract(filename, '\d\d?\.\d\d?\.\d\d'), '(\d\d)$', '20\1'
           ), '%m.%d.%Y')::DATE AS stamp_date
    FROM contents JOIN files USING (source_file_path)
    WHERE year BETWEEN 2014 AND 2026
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY landing_time, source_file_path) = 1
),
placed AS (
    SELECT source_file_path, landing_time, folder,
           coalesce(term_year, year) AS series_year, coalesce(term_name, term) AS series_term
    FROM originals
    LEFT JOIN academic_terms ON term = 'Unknown' AND stamp_date BETWEEN starts_on AND ends_on
    QUALIFY row_number() OVER (PARTITION BY source_file_path ORDER BY term_id) = 1
),
standings AS (
    SELECT source_file_path,
           CASE WHEN series_term = 'Unknown' THEN 'no_term'
                WHEN lead(source_file_path) OVER (
                    PARTITION BY folder, series_year, series_term
                    ORDER BY landing_time, source_file_path) IS NULL THEN 'latest'
                ELSE 'superseded' END AS standing
    FROM placed
),
checked AS (
    SELECT source_file_path, sheet_row, cells[1] AS course, cells[4] AS code,
           coalesce(TRY_CAST(regexp_extract(
               cells[14], '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1) AS INTEGER), 0) AS size,
           CASE WHEN coalesce(cells[3], cells[4], cells[5], cells[6]) IS NULL THEN 'remark'
                WHEN size NOT BETWEEN 0 AND 5000 THEN 'implausible'
                WHEN row_number() OVER (PARTITION BY source_file_path, sheet_row) > 1 THEN 'retried'
           END AS flaw
    FROM realigned
),
judged AS (
    SELECT year, size, coalesce(
        flaw,
        CASE WHEN code IS NOT NULL AND row_number() OVER (
            PARTITION BY source_file_path, course, code, flaw ORDER BY sheet_row
        ) > 1 THEN 'relisted' END,
        standing,
        'copied') AS fate
    FROM checked JOIN files USING (source_file_path) LEFT JOIN standings USING (source_file_path)
)
SELECT year, gold_enrollments,
       (sum(size) - gold_enrollments)::BIGINT AS moved_columns,
       -sum(if(fate = 'remark', size, 0))::BIGINT AS subtotals_and_notes,
       -sum(if(fate = 'implausible', size, 0))::BIGINT AS implausible_counts,
       -sum(if(fate = 'retried', size, 0))::BIGINT AS retried_rows,
       -sum(if(fate = 'relisted', size, 0))::BIGINT AS repeated_sections,
       -sum(if(fate = 'copied', size, 0))::BIGINT AS copied_reports,
       -sum(if(fate = 'superseded', size, 0))::BIGINT AS superseded_reports,
       sum(if(fate IN ('latest', 'no_term'), size, 0))::BIGINT AS corrected_enrollments,
       sum(if(fate = 'no_term', size, 0))::BIGINT AS of_unknown_term
FROM judged
JOIN (SELECT year, sum(Total)::BIGINT AS gold_enrollments FROM windowed GROUP BY year) USING (year)
GROUP BY year, gold_enrollments

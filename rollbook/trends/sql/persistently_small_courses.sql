WITH counts AS (
    SELECT DISTINCT source_file_path, sheet_row, TRY_CAST(regexp_extract(
        COLUMNS('^(UGrad|Grad|NonDegree|XReg|VUS|Employee|Total)$'),
        '^[ \t\r\n]*(\+?\d+|-0+)(\.\d*)?[ \t\r\n]*$', 1) AS INTEGER)::BIGINT
    FROM bronze
),
sizes AS (
    SELECT source_file_path, sheet_row,
           coalesce(Total, UGrad + Grad + NonDegree + XReg + VUS + Employee) AS students
    FROM counts
),
offerings AS (
    SELECT folder, Course_ID, year, term, sum(students) AS size, size < 5 AS is_small,
           2 * year + (term = 'Fall')::INTEGER AS period
    FROM current_rows JOIN sizes USING (source_file_path, sheet_row)
    GROUP BY folder, Course_ID, year, term
    HAVING count(students) = count(*) OR size >= 5
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY folder, Course_ID ORDER BY period DESC)
           - row_number() OVER (PARTITION BY folder, Course_ID, is_small ORDER BY period DESC)
               AS run
    FROM offerings
)
SELECT folder, Course_ID,
       min(year) AS first_year, arg_min(term, period) AS first_term,
       max(year) AS last_year, arg_max(term, period) AS last_term,
       count(*) AS offerings, sum(size)::BIGINT AS total_enrollments, run = 0 AS is_ongoing
FROM numbered
WHERE is_small
GROUP BY folder, Course_ID, run
HAVING count(*) >= 3

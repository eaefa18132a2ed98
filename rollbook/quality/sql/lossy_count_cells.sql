WITH cells AS (
    SELECT column_name, raw_text, lacks_cell OR year IS NULL AS flagged,
           TRY_CAST(regexp_extract(raw_text, '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1)
               AS INTEGER) AS value
    FROM (SELECT * FROM bronze JOIN files USING (source_file_path))
    UNPIVOT (raw_text FOR column_name IN (
        UGrad, Grad, NonDegree, XReg, VUS, Employee, Withdraw, Total))
)
SELECT column_name, raw_text,
       CASE WHEN value IS NULL THEN 'zeroed' ELSE 'truncated' END AS loss,
       coalesce(value, 0) AS silver_value,
       count(*) AS cell_count,
       count(*) FILTER (NOT flagged) AS unflagged_cells
FROM cells
WHERE value IS NULL OR regexp_matches(split_part(raw_text, '.', 2), '[1-9]')
GROUP BY ALL

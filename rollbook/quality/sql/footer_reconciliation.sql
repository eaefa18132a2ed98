WITH loaded AS (
    SELECT source_file_path, count(Total) AS loaded_rows,
           coalesce(sum(Total), 0)::BIGINT AS loaded_total
    FROM files LEFT JOIN silver USING (source_file_path)
    GROUP BY ALL
),
footers AS (
    SELECT source_file_path,
           last(_c13 ORDER BY sheet_row) FILTER (_c0 LIKE 'Grand Total%') AS total_cell,
           last(_c1 ORDER BY sheet_row) FILTER (regexp_matches(_c1, '^Rows 1 - \d')) AS rows_cell
    FROM report_rows
    GROUP BY ALL
)
SELECT source_file_path, loaded_rows,
       TRY_CAST(regexp_extract(rows_cell, '^Rows 1 - (\d+)', 1) AS INTEGER)::BIGINT AS stated_rows,
       loaded_total,
       TRY_CAST(regexp_extract(total_cell, '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1)
           AS INTEGER)::BIGINT AS stated_total,
       CASE WHEN stated_rows IS NULL OR stated_total IS NULL THEN 'no_footer'
            WHEN stated_rows = loaded_rows AND stated_total = loaded_total THEN 'ok'
            ELSE 'mismatch' END AS status
FROM loaded JOIN footers USING (source_file_path)

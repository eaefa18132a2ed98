SELECT source_file_path,
       CASE WHEN coalesce(_c0, _c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9, _c10, _c11, _c12, _c13)
                 IS NULL THEN 'blank'
            WHEN _c0 LIKE '%Class Enrollment Summary%' THEN 'title'
            WHEN _c0 LIKE '%Time run:%' THEN 'time_run'
            WHEN _c0 = 'Course ID' THEN 'header'
            WHEN _c0 LIKE 'Grand Total%' THEN 'grand_total'
            WHEN _c0 = 'and' OR _c1 LIKE '%Class Acad Career Code%' THEN 'criteria'
            WHEN _c1 LIKE '%Rows 1 -%' THEN 'footer'
            WHEN _c0 IS NULL THEN 'no_id'
            WHEN _c1 IS NULL THEN 'no_title'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count
FROM report_rows
GROUP BY ALL

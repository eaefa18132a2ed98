WITH stamps AS (
    SELECT source_file_path, max(landed_at) AS landed_at,
           split_part(first(_c0 ORDER BY sheet_row) FILTER (_c0 LIKE 'Time run: %'), ' ', 3)
               AS stamp
    FROM report_rows
    GROUP BY ALL
)
SELECT source_file_path, landed_at,
       CASE WHEN regexp_full_match(stamp, '\d\d?/\d\d?/(\d\d)?\d\d') AND stamp NOT LIKE '%/0000'
            THEN try_strptime(regexp_replace(stamp, '/(\d\d)$', '/20\1'), '%m/%d/%Y')::DATE
       END AS run_date,
       (landed_at::DATE - run_date)::INTEGER AS delay_days,
       delay_days > 30 AS is_late
FROM stamps

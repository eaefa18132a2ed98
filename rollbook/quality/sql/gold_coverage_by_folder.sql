SELECT folder,
       CASE WHEN year = 0 THEN 'undated' WHEN year < 2014 THEN 'before'
            WHEN year <= 2026 THEN 'counted' ELSE 'after' END AS coverage,
       count(DISTINCT source_file_path) AS file_count,
       count(*) AS row_count,
       count(*) FILTER (has_expectation_violation) AS flagged_rows,
       sum(Total)::BIGINT AS total_enrollments,
       count(*) / sum(count(*)) OVER (PARTITION BY folder) AS row_share
FROM silver
GROUP BY folder, coverage

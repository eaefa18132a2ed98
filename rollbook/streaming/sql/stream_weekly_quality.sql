WITH landed AS (
    SELECT date_trunc('week', landed_at)::DATE AS week_start,
           count(DISTINCT source_file_path) AS file_count, count(*) AS raw_rows
    FROM report_rows GROUP BY ALL
),
kept AS (
    SELECT date_trunc('week', landed_at)::DATE AS week_start,
           count(*) AS n, count(*) FILTER (has_expectation_violation) AS flagged
    FROM silver GROUP BY ALL
)
SELECT landed.*, coalesce(n, 0) AS silver_rows, coalesce(flagged, 0) AS flagged_rows,
       flagged / n AS flagged_share
FROM landed LEFT JOIN kept USING (week_start)

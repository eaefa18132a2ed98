WITH sizes AS (
    SELECT source_file_path AS path, Course_ID, Course_Section_Code, sum(Total)::BIGINT AS size
    FROM silver_once GROUP BY ALL
),
earlier AS (
    SELECT source_file_path, Course_ID, Course_Section_Code, previous_path, size AS total_before
    FROM snapshots JOIN sizes ON path = previous_path
),
later AS (
    SELECT source_file_path, Course_ID, Course_Section_Code, previous_path, size AS total_after
    FROM snapshots JOIN sizes ON path = source_file_path
    WHERE previous_path IS NOT NULL
)
SELECT source_file_path, Course_ID, Course_Section_Code, previous_path,
       CASE WHEN total_before IS NULL THEN 'added' WHEN total_after IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       total_before, total_after
FROM earlier FULL JOIN later USING (source_file_path, Course_ID, Course_Section_Code, previous_path)
WHERE total_before IS DISTINCT FROM total_after

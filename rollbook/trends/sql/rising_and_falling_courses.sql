WITH totals AS (
    SELECT Course_ID, year, sum(Total)::BIGINT AS total FROM current_rows GROUP BY ALL
)
SELECT now.year,
       CASE WHEN now.total > earlier.total THEN 'rising' ELSE 'falling' END AS direction,
       row_number() OVER (
           PARTITION BY now.year, direction
           ORDER BY abs(now.total - earlier.total) DESC, now.Course_ID
       )::INTEGER AS position,
       now.Course_ID, earlier.total AS previous_enrollments, now.total AS total_enrollments,
       now.total - earlier.total AS difference
FROM totals AS now
JOIN totals AS earlier ON earlier.Course_ID = now.Course_ID AND earlier.year = now.year - 1
WHERE now.total <> earlier.total
QUALIFY position <= 10

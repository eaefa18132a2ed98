WITH totals AS (
    SELECT Course_Department, year, sum(Total)::BIGINT AS total FROM windowed GROUP BY ALL
)
SELECT now.Course_Department, now.year,
       now.total AS total_enrollments,
       earlier.total AS previous_enrollments,
       CASE WHEN earlier.total > 0 THEN (now.total - earlier.total) / earlier.total END AS growth,
       now.total / (SELECT sum(total) FROM totals WHERE year = now.year HAVING sum(total) > 0)
           AS year_share,
       (SELECT avg(total) FROM totals
        WHERE Course_Department = now.Course_Department AND year BETWEEN now.year - 2 AND now.year)
           AS three_year_mean
FROM totals AS now
LEFT JOIN totals AS earlier
  ON earlier.Course_Department = now.Course_Department AND earlier.year = now.year - 1

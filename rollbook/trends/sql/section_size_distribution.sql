SELECT Course_Department, year,
       count(*) AS sections,
       count(*) FILTER (Total < 10) AS small_sections,
       count(*) FILTER (Total >= 100) AS large_sections,
       avg(Total) AS mean_size,
       quantile_cont(Total::DOUBLE, 0.5) AS median_size,
       quantile_cont(Total::DOUBLE, 0.9) AS p90_size
FROM current_rows
WHERE Total > 0
GROUP BY ALL

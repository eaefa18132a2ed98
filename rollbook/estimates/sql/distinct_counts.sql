-- What approx_distinct_by_year estimates.
SELECT coalesce(year::VARCHAR, 'all') AS period, count(*) AS row_count,
       count(DISTINCT Course_ID) AS course_ids,
       count(DISTINCT nullif(Instructor_Full_Name, 'Unknown')) AS instructors
FROM windowed
GROUP BY ROLLUP (year)

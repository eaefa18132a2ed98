SELECT year_from, year_to,
       row_number() OVER (
           PARTITION BY year_from, year_to
           ORDER BY sum(Total) DESC, Course_ID, Course_Title, Course_Name, Course_Department
       )::INTEGER AS position,
       Course_ID, Course_Title, Course_Name, Course_Department,
       sum(Total)::BIGINT AS total_enrollments
FROM silver
JOIN (VALUES (2014, 2026, 5), (1998, 2013, 10), (2022, 2027, 20)) AS windows(year_from, year_to, k)
  ON year BETWEEN year_from AND year_to
GROUP BY year_from, year_to, k, Course_ID, Course_Title, Course_Name, Course_Department
QUALIFY position <= k

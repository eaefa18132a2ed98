SELECT year,
       row_number() OVER (
           PARTITION BY year
           ORDER BY sum(Total) DESC, Course_ID, Course_Title, Course_Name, Course_Department
       )::INTEGER AS position,
       Course_ID, Course_Title, Course_Name, Course_Department,
       sum(Total)::BIGINT AS total_enrollments
FROM windowed
GROUP BY year, Course_ID, Course_Title, Course_Name, Course_Department
QUALIFY position <= 5

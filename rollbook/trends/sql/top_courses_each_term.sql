WITH ranked AS (
    SELECT folder, year, term,
           row_number() OVER (
               PARTITION BY folder, year, term
               ORDER BY sum(Total) DESC, Course_ID, Course_Title, Course_Name, Course_Department
           )::INTEGER AS position,
           Course_ID, Course_Title, Course_Name, Course_Department,
           sum(Total)::BIGINT AS total_enrollments
    FROM windowed
    GROUP BY folder, year, term, Course_ID, Course_Title, Course_Name, Course_Department
)
SELECT ranked.*, earlier.position AS previous_position
FROM ranked
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM ranked) AS earlier
USING (folder, year, term, Course_ID, Course_Title, Course_Name, Course_Department)
WHERE ranked.position <= 5

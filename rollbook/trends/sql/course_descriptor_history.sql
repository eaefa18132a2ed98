WITH periods AS (
    SELECT Course_ID, year, term, [Course_Title, Course_Name, Course_Department] AS description
    FROM silver
    WHERE year <> 0 AND term <> 'Unknown'
    GROUP BY Course_ID, year, term, description
    QUALIFY 1 = row_number() OVER (
        PARTITION BY Course_ID, year, term ORDER BY count(*) DESC, description)
),
starts AS (
    SELECT * FROM periods
    QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY Course_ID ORDER BY year, term DESC)
)
SELECT Course_ID, (row_number() OVER in_time)::INTEGER AS version_no,
       description[1] AS Course_Title, description[2] AS Course_Name,
       description[3] AS Course_Department,
       year AS from_year, term AS from_term,
       lead(year) OVER in_time AS until_year, lead(term) OVER in_time AS until_term
FROM starts
WINDOW in_time AS (PARTITION BY Course_ID ORDER BY year, term DESC)

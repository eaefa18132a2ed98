-- The rows of term_enrollment_forecast, without the forecast.
WITH terms AS (
    SELECT folder, Course_ID, year, term, greatest(sum(Total), 0)::BIGINT AS actual
    FROM current_rows
    GROUP BY ALL
)
SELECT folder, Course_ID, tested.term, tested.actual,
       last(past.actual ORDER BY past.year, past.term DESC) AS baseline
FROM terms AS tested JOIN terms AS past USING (folder, Course_ID)
WHERE tested.year = 2026 AND past.year < 2026
GROUP BY ALL

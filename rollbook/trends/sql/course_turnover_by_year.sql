WITH offers AS (
    SELECT folder, year, list(DISTINCT Course_ID) AS ids FROM silver WHERE year <> 0 GROUP BY ALL
),
with_history AS (
    SELECT *,
           coalesce(flatten(list(ids) OVER (school RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)), [])
               AS last_year,
           coalesce(flatten(list(ids) OVER (
               school RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ever
    FROM offers
    WINDOW school AS (PARTITION BY folder ORDER BY year)
)
SELECT folder, year, len(ids) AS offered,
       offered - len(list_intersect(ids, ever)) AS introduced,
       len(list_intersect(ids, last_year)) AS continued,
       offered - introduced - continued AS revived,
       len(last_year) - continued AS dropped
FROM with_history
WHERE year BETWEEN 2014 AND 2026

WITH months AS (
    SELECT year, date_trunc('month', landed_at)::DATE AS landing_month,
           count(DISTINCT source_file_path) AS file_count, sum(Total)::BIGINT AS added_enrollments
    FROM windowed
    GROUP BY ALL
),
summed AS (
    SELECT months.*, sum(other.added_enrollments) AS final,
           sum(if(other.landing_month <= months.landing_month, other.added_enrollments, 0))::BIGINT
               AS total_enrollments
    FROM months JOIN months AS other USING (year)
    GROUP BY ALL
)
SELECT * EXCLUDE (final), CASE WHEN final > 0 THEN total_enrollments / final END AS share_of_final
FROM summed

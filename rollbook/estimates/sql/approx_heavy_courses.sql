SELECT Course_ID, sum(Total)::BIGINT AS estimated_enrollments,
       (sum(sum(Total)) OVER ())::BIGINT AS all_enrollments
FROM windowed
WHERE Total > 0
GROUP BY Course_ID
QUALIFY 200 * estimated_enrollments >= all_enrollments

-- Walks backwards from the courses that stand, so courses in or before a loop are never reached.
WITH RECURSIVE chains(course_id, final_course_id, hops) AS (
    SELECT course_id, course_id, 0 FROM course_catalog
    WHERE replaced_by IS NULL OR replaced_by NOT IN (SELECT course_id FROM course_catalog)
    UNION ALL
    SELECT retired.course_id, final_course_id, hops + 1
    FROM chains JOIN course_catalog AS retired ON retired.replaced_by = chains.course_id
)
SELECT course_id, final_course_id, hops,
       coalesce(own, 0)::BIGINT AS own_enrollments,
       CASE WHEN hops IS NOT NULL
            THEN sum(own_enrollments) OVER (PARTITION BY final_course_id)
       END::BIGINT AS chain_enrollments
FROM course_catalog
LEFT JOIN chains USING (course_id)
LEFT JOIN (SELECT Course_ID, sum(Total) AS own FROM windowed GROUP BY ALL) USING (course_id)

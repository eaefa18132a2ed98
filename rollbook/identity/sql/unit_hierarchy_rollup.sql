WITH RECURSIVE covers(unit_id, covered) AS (
    SELECT unit_id, unit_id FROM academic_units
    UNION
    SELECT covers.unit_id, child.unit_id
    FROM covers JOIN academic_units AS child ON child.parent_unit_id = covered
),
owned AS (
    SELECT year, Total, covered
    FROM windowed
    JOIN (SELECT unit_name, min(unit_id) AS covered FROM academic_units GROUP BY ALL)
      ON unit_name = Course_Department
)
SELECT unit_id, year, unit_name,
       coalesce(sum(Total) FILTER (covered = unit_id), 0)::BIGINT AS own_enrollments,
       sum(Total)::BIGINT AS total_enrollments
FROM academic_units JOIN covers USING (unit_id) JOIN owned USING (covered)
GROUP BY ALL

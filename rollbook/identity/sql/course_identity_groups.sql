WITH RECURSIVE listed AS (
    SELECT * FROM silver WHERE Course_ID NOT IN ('', 'Unknown')
),
named AS (
    SELECT DISTINCT folder, Course_Name, Course_ID FROM listed
    WHERE Course_Name NOT IN ('', 'Unknown')
),
links AS (
    SELECT DISTINCT one.Course_ID AS here, other.Course_ID AS there
    FROM named AS one JOIN named AS other USING (folder, Course_Name)
),
reachable(Course_ID, reached) AS (
    SELECT Course_ID, Course_ID FROM listed
    UNION
    SELECT Course_ID, there FROM reachable JOIN links ON here = reached
),
members AS (
    SELECT Course_ID, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
)
SELECT members.*,
       coalesce(sum(sum(Total)) OVER (PARTITION BY group_id), 0)::BIGINT AS group_enrollments
FROM members LEFT JOIN windowed USING (Course_ID)
GROUP BY Course_ID, group_id, group_size

SELECT year, term, Course_Department,
       count(*) AS row_count,
       count(DISTINCT Course_ID) AS course_ids,
       sum(UGrad)::BIGINT AS total_ugrad_enrollments,
       sum(Withdraw)::BIGINT AS withdraw_count,
       sum(Total)::BIGINT AS total_enrollments
FROM windowed
GROUP BY CUBE (year, term, Course_Department)
HAVING row_count > 0

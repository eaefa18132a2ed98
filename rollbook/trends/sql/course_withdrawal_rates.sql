WITH courses AS (
    SELECT Course_Department, Course_ID,
           sum(Withdraw)::BIGINT AS withdraw_count,
           sum(Total::BIGINT + Withdraw)::BIGINT AS students,
           withdraw_count / students AS withdrawal_rate,
           sum(withdraw_count) OVER department / sum(students) OVER department AS department_rate
    FROM windowed
    WHERE Withdraw >= 0 AND Total >= 0
    GROUP BY Course_Department, Course_ID
    WINDOW department AS (PARTITION BY Course_Department)
)
SELECT *, rank() OVER (PARTITION BY Course_Department ORDER BY withdrawal_rate DESC)::INTEGER
           AS department_rank
FROM courses
WHERE students >= 100

SELECT Course_Department, year, category, sum(students)::BIGINT AS enrollments,
       CASE WHEN sum(enrollments) OVER all_six > 0
            THEN enrollments / sum(enrollments) OVER all_six END AS share
FROM windowed UNPIVOT (students FOR category IN (UGrad, Grad, NonDegree, XReg, VUS, Employee))
GROUP BY Course_Department, year, category
WINDOW all_six AS (PARTITION BY Course_Department, year)

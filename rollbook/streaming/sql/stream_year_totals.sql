SELECT year, count(*) AS row_count,
       sum(UGrad)::BIGINT AS total_ugrad_enrollments, sum(Total)::BIGINT AS total_enrollments
FROM windowed
GROUP BY year

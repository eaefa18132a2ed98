SELECT year, sum(UGrad)::BIGINT AS total_ugrad_enrollments FROM windowed GROUP BY year

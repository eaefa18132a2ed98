SELECT year, sum(Total)::BIGINT AS total_enrollments FROM windowed GROUP BY year

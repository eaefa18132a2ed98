SELECT Course_ID, count(*)::INTEGER AS points,
       regr_slope(total, year) AS slope,
       regr_intercept(total, year - 2027) AS projected_2027,
       CASE WHEN min(total) < max(total) THEN corr(total, year) ^ 2 END AS r_squared
FROM (SELECT Course_ID, year, sum(Total)::DOUBLE AS total FROM current_rows GROUP BY ALL)
GROUP BY Course_ID
HAVING points >= 3

-- The sizes whose percentiles approx_section_size_quantiles estimates.
SELECT year, list(Total) AS sizes FROM windowed WHERE Total > 0 GROUP BY year

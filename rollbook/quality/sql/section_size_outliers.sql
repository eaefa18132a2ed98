WITH centred AS (
    SELECT source_file_path, sheet_row, Course_ID, Total,
           median(Total::DOUBLE) OVER (PARTITION BY Course_ID) AS median_total
    FROM silver_once
    QUALIFY count(*) OVER (PARTITION BY Course_ID) >= 8
)
SELECT *, median(abs(Total - median_total)) OVER (PARTITION BY Course_ID) AS median_deviation
FROM centred
QUALIFY abs(Total - median_total) > 6 * greatest(median_deviation, 1)

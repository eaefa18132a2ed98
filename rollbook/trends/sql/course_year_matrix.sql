SELECT Course_ID, Course_Title, Course_Name, Course_Department,
       (sum(Total) FILTER (year = 2014))::BIGINT AS y2014,
       (sum(Total) FILTER (year = 2015))::BIGINT AS y2015,
       (sum(Total) FILTER (year = 2016))::BIGINT AS y2016,
       (sum(Total) FILTER (year = 2017))::BIGINT AS y2017,
       (sum(Total) FILTER (year = 2018))::BIGINT AS y2018,
       (sum(Total) FILTER (year = 2019))::BIGINT AS y2019,
       (sum(Total) FILTER (year = 2020))::BIGINT AS y2020,
       (sum(Total) FILTER (year = 2021))::BIGINT AS y2021,
       (sum(Total) FILTER (year = 2022))::BIGINT AS y2022,
       (sum(Total) FILTER (year = 2023))::BIGINT AS y2023,
       (sum(Total) FILTER (year = 2024))::BIGINT AS y2024,
       (sum(Total) FILTER (year = 2025))::BIGINT AS y2025,
       (sum(Total) FILTER (year = 2026))::BIGINT AS y2026,
       sum(Total)::BIGINT AS total_enrollments,
       count(DISTINCT year)::INTEGER AS years_offered
FROM windowed
GROUP BY ALL

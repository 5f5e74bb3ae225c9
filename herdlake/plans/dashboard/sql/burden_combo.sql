-- Measles coverage and incidence per year, for the world (null region) and each region.
WITH figures AS (
    SELECT who_region, year, coverage FROM located_wuenic WHERE antigen_code = 'MCV1'
    UNION ALL BY NAME
    SELECT who_region, year, incidence_rate FROM located_incidence WHERE disease_code = 'MEASLES'
)
SELECT who_region, year, avg(coverage) AS avg_coverage, avg(incidence_rate) AS avg_incidence
FROM figures
WHERE year IS NOT NULL AND who_region IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT NULL, year, avg(coverage), avg(incidence_rate)
FROM figures
WHERE year IS NOT NULL
GROUP BY year

-- The ten countries with the lowest latest-year coverage per antigen.
SELECT
    antigen_code,
    (row_number() OVER by_coverage)::INT AS place,
    country_code,
    country_name,
    who_region,
    avg_coverage
FROM country_coverage_means
WHERE year = latest_year
WINDOW by_coverage AS (PARTITION BY antigen_code ORDER BY round(avg_coverage, 10), country_code)
QUALIFY place <= 10

-- The ten countries with most measles cases, for the world (null region) and each region.
WITH totals AS (
    SELECT
        unnest(if(who_region IS NULL, [NULL], [NULL, who_region])) AS who_region,
        country_code,
        country_name,
        year,
        sum(cases)::BIGINT AS total_cases
    FROM (
        SELECT * FROM located_cases WHERE disease_code = 'MEASLES' QUALIFY year = max(year) OVER ()
    ) AS latest
    WHERE country_code IS NOT NULL
    GROUP BY latest.who_region, country_code, country_name, year
)
SELECT
    who_region,
    (row_number() OVER by_cases)::INT AS place,
    * EXCLUDE (who_region)
FROM totals
LEFT JOIN (
    SELECT country_code, year, avg_coverage FROM country_coverage_means WHERE antigen_code = 'MCV1'
) USING (country_code, year)
WINDOW by_cases AS (PARTITION BY who_region ORDER BY total_cases DESC NULLS LAST, country_code)
QUALIFY place <= 10

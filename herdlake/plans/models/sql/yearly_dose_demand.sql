-- Doses given per country, antigen and year.
SELECT country_code, antigen_code, year, sum(doses)::BIGINT AS doses
FROM fact_coverage
WHERE coverage_category = 'ADMIN' AND doses >= 0
    AND country_code IS NOT NULL AND antigen_code IS NOT NULL AND year IS NOT NULL
GROUP BY ALL

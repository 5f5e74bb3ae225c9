-- Coverage against that of the calendar year before.
SELECT country_code, antigen_code, year, avg_coverage, avg_coverage - year_before AS yoy_change
FROM country_coverage_means
LEFT JOIN (
    SELECT country_code, antigen_code, year::BIGINT + 1 AS year, avg_coverage AS year_before
    FROM country_coverage_means
) USING (country_code, antigen_code, year)

-- Measles coverage and incidence per country in 2023.
SELECT country_code, country_name, who_region, year, avg_coverage, avg_incidence
FROM country_coverage_means
LEFT JOIN (SELECT * FROM country_incidence_means WHERE disease_code = 'MEASLES')
    USING (country_code, year)
WHERE antigen_code = 'MCV1' AND year = 2023

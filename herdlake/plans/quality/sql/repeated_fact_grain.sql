-- Natural keys with more than one fact row.
SELECT * EXCLUDE (value), count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT 'fact_coverage', country_code, year, antigen_code, coverage_category, coverage
    FROM fact_coverage
    UNION ALL
    SELECT 'fact_incidence', country_code, year, disease_code, NULL, incidence_rate
    FROM fact_incidence
    UNION ALL
    SELECT 'fact_reported_cases', country_code, year, disease_code, NULL, cases
    FROM fact_reported_cases
) AS figures (table_name, country_code, year, item_code, coverage_category, value)
GROUP BY ALL
HAVING count(*) > 1

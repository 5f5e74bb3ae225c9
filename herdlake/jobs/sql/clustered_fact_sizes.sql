-- Rows and country-years per fact and antigen or disease.
SELECT
    table_name,
    item_code,
    count(*) AS n_rows,
    count(DISTINCT (country_code, year))
        FILTER (country_code IS NOT NULL AND year IS NOT NULL) AS n_country_years
FROM (
    SELECT 'fact_coverage', antigen_code, country_code, year FROM fact_coverage
    UNION ALL
    SELECT 'fact_incidence', disease_code, country_code, year FROM fact_incidence
    UNION ALL
    SELECT 'fact_reported_cases', disease_code, country_code, year FROM fact_reported_cases
    UNION ALL
    SELECT 'fact_vaccine_introduction', NULL, country_code, year FROM fact_vaccine_introduction
    UNION ALL
    SELECT 'fact_vaccine_schedule', NULL, country_code, year FROM fact_vaccine_schedule
) AS facts (table_name, item_code, country_code, year)
GROUP BY ALL

-- The fact rows of DTP3 and measles in the African region in 2023.
SELECT table_name, fact_id, country_code
FROM (
    SELECT 'fact_coverage', coverage_id, country_code, year
    FROM fact_coverage
    WHERE antigen_code = 'DTPCV3' AND coverage_category = 'WUENIC'
    UNION ALL
    SELECT 'fact_incidence', incidence_id, country_code, year
    FROM fact_incidence
    WHERE disease_code = 'MEASLES'
    UNION ALL
    SELECT 'fact_reported_cases', case_id, country_code, year
    FROM fact_reported_cases
    WHERE disease_code = 'MEASLES'
    UNION ALL
    SELECT 'fact_vaccine_introduction', intro_id, country_code, year FROM fact_vaccine_introduction
    UNION ALL
    SELECT 'fact_vaccine_schedule', schedule_id, country_code, year FROM fact_vaccine_schedule
) AS facts (table_name, fact_id, country_code, year)
JOIN dim_country USING (country_code)
WHERE year = 2023 AND who_region = 'AFRO'

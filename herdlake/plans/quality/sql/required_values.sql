-- For every star row, the values of its required columns, as text.
SELECT
    'dim_country' AS table_name,
    [country_code, country_name] AS cells
FROM dim_country
UNION ALL
SELECT
    'dim_antigen' AS table_name,
    [antigen_code, antigen_description] AS cells
FROM dim_antigen
UNION ALL
SELECT
    'dim_disease' AS table_name,
    [disease_code, disease_description] AS cells
FROM dim_disease
UNION ALL
SELECT
    'dim_vaccine' AS table_name,
    [vaccine_code, vaccine_description] AS cells
FROM dim_vaccine
UNION ALL
SELECT
    'fact_coverage' AS table_name,
    [coverage_id::TEXT, country_code, year::TEXT, antigen_code] AS cells
FROM fact_coverage
UNION ALL
SELECT
    'fact_incidence' AS table_name,
    [incidence_id::TEXT, country_code, year::TEXT, disease_code] AS cells
FROM fact_incidence
UNION ALL
SELECT
    'fact_reported_cases' AS table_name,
    [case_id::TEXT, country_code, year::TEXT, disease_code] AS cells
FROM fact_reported_cases
UNION ALL
SELECT
    'fact_vaccine_introduction' AS table_name,
    [intro_id::TEXT, country_code, year::TEXT, vaccine_description] AS cells
FROM fact_vaccine_introduction
UNION ALL
SELECT
    'fact_vaccine_schedule' AS table_name,
    [schedule_id::TEXT, country_code, year::TEXT, vaccine_code] AS cells
FROM fact_vaccine_schedule

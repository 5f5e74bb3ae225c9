-- The required columns of each star table, its primary key first.
SELECT *
FROM (VALUES
    ('dim_country', ['country_code', 'country_name']),
    ('dim_antigen', ['antigen_code', 'antigen_description']),
    ('dim_disease', ['disease_code', 'disease_description']),
    ('dim_vaccine', ['vaccine_code', 'vaccine_description']),
    ('fact_coverage', ['coverage_id', 'country_code', 'year', 'antigen_code']),
    ('fact_incidence', ['incidence_id', 'country_code', 'year', 'disease_code']),
    ('fact_reported_cases', ['case_id', 'country_code', 'year', 'disease_code']),
    ('fact_vaccine_introduction', ['intro_id', 'country_code', 'year', 'vaccine_description']),
    ('fact_vaccine_schedule', ['schedule_id', 'country_code', 'year', 'vaccine_code'])
) AS declared (table_name, required)

-- Rows and measure sum of the twelve exported tables.
SELECT 'dim_country' AS table_name, count(*) AS n_rows, NULL::DOUBLE AS measure_sum FROM dim_country
UNION ALL
SELECT 'dim_antigen', count(*), NULL FROM dim_antigen
UNION ALL
SELECT 'dim_disease', count(*), NULL FROM dim_disease
UNION ALL
SELECT 'dim_vaccine', count(*), NULL FROM dim_vaccine
UNION ALL
SELECT 'fact_coverage', count(*), sum(coverage) FROM fact_coverage
UNION ALL
SELECT 'fact_incidence', count(*), sum(incidence_rate) FROM fact_incidence
UNION ALL
SELECT 'fact_reported_cases', count(*), sum(cases) FROM fact_reported_cases
UNION ALL
SELECT 'fact_vaccine_introduction', count(*), NULL FROM fact_vaccine_introduction
UNION ALL
SELECT 'fact_vaccine_schedule', count(*), sum(schedule_rounds) FROM fact_vaccine_schedule
UNION ALL
SELECT 'aggregate_coverage_rollups', count(*), sum(coverage)
FROM rollups
WHERE sheet = 'coverage'
UNION ALL
SELECT 'aggregate_incidence_rollups', count(*), sum(incidence_rate)
FROM rollups
WHERE sheet = 'incidence'
UNION ALL
SELECT 'aggregate_cases_rollups', count(*), sum(cases)
FROM rollups
WHERE sheet = 'cases'

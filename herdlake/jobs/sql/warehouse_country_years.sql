-- The headline figures per country and year, from the rows that a load accepts.
WITH accepted AS (
    SELECT * FROM (
        SELECT *, antigen_code AS item FROM fact_coverage
        UNION ALL BY NAME SELECT *, disease_code AS item FROM fact_incidence
        UNION ALL BY NAME SELECT *, disease_code AS item FROM fact_reported_cases
        UNION ALL BY NAME SELECT *, vaccine_description AS item FROM fact_vaccine_introduction
        UNION ALL BY NAME SELECT *, vaccine_code AS item FROM fact_vaccine_schedule
    )
    WHERE country_code IS NOT NULL AND year IS NOT NULL AND item IS NOT NULL
)
SELECT
    country_code,
    year,
    country_name,
    who_region,
    avg(coverage) FILTER (item = 'DTPCV3' AND coverage_category = 'WUENIC') AS dtpcv3_coverage,
    avg(coverage) FILTER (item = 'MCV1' AND coverage_category = 'WUENIC') AS mcv1_coverage,
    avg(incidence_rate) FILTER (item = 'MEASLES') AS measles_incidence,
    try_cast(sum(cases) FILTER (item = 'MEASLES') AS BIGINT) AS measles_cases,
    count(DISTINCT item) FILTER (introduced = 'Yes') AS n_introduced,
    count(DISTINCT vaccine_code) AS n_scheduled
FROM accepted
LEFT JOIN (SELECT * FROM dim_country WHERE country_name IS NOT NULL) USING (country_code)
GROUP BY ALL

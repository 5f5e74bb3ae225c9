-- The supplied group figures of the three measure sheets.
SELECT * REPLACE (
    try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year,
    if(isnan(target_number), NULL, target_number) AS target_number,
    if(isnan(doses), NULL, doses) AS doses,
    if(isnan(coverage), NULL, coverage) AS coverage,
    if(isnan(incidence_rate), NULL, incidence_rate) AS incidence_rate,
    if(isnan(cases), NULL, cases) AS cases
)
FROM (
    SELECT 'coverage' AS sheet, * FROM raw_coverage
    UNION ALL BY NAME
    SELECT 'incidence' AS sheet, * FROM raw_incidence
    UNION ALL BY NAME
    SELECT 'cases' AS sheet, * FROM raw_cases
)
WHERE geo_group IS NULL OR (geo_group <> 'COUNTRIES' AND NOT starts_with(geo_group, 'Created:'))

-- What became of every raw row, and the size of each dimension.
WITH fates AS (
    SELECT 'coverage' AS table_name, CASE
        WHEN starts_with(geo_group, 'Created:') THEN 'footer'
        WHEN geo_group IS DISTINCT FROM 'COUNTRIES' THEN 'not_country'
        WHEN coverage IS NULL OR isnan(coverage) THEN 'missing_measure'
        WHEN row_no IN (SELECT row_no FROM cleaned_coverage) THEN 'final'
        ELSE 'duplicate'
    END AS fate
    FROM raw_coverage
    UNION ALL
    SELECT 'incidence' AS table_name, CASE
        WHEN starts_with(geo_group, 'Created:') THEN 'footer'
        WHEN geo_group IS DISTINCT FROM 'COUNTRIES' THEN 'not_country'
        WHEN incidence_rate IS NULL OR isnan(incidence_rate) THEN 'missing_measure'
        WHEN row_no IN (SELECT row_no FROM cleaned_incidence) THEN 'final'
        ELSE 'duplicate'
    END AS fate
    FROM raw_incidence
    UNION ALL
    SELECT 'cases' AS table_name, CASE
        WHEN starts_with(geo_group, 'Created:') THEN 'footer'
        WHEN geo_group IS DISTINCT FROM 'COUNTRIES' THEN 'not_country'
        WHEN cases IS NULL OR isnan(cases) THEN 'missing_measure'
        WHEN row_no IN (SELECT row_no FROM cleaned_cases) THEN 'final'
        ELSE 'duplicate'
    END AS fate
    FROM raw_cases
    UNION ALL
    SELECT 'introduction' AS table_name, CASE
        WHEN starts_with(iso_3_code, 'Created:') THEN 'footer'
        WHEN iso_3_code IS NULL THEN 'not_country'
        WHEN row_no IN (SELECT row_no FROM cleaned_introduction) THEN 'final'
        ELSE 'duplicate'
    END AS fate
    FROM raw_introduction
    UNION ALL
    SELECT 'schedule' AS table_name, CASE
        WHEN starts_with(iso_3_code, 'Created:') THEN 'footer'
        WHEN iso_3_code IS NULL THEN 'not_country'
        WHEN row_no IN (SELECT row_no FROM cleaned_schedule) THEN 'final'
        ELSE 'duplicate'
    END AS fate
    FROM raw_schedule
),
stages AS (
    SELECT table_name, unnest([
        'raw', 'footer', 'not_country', 'country_level', 'missing_measure', 'duplicate', 'final'
    ]) AS stage
    FROM unnest(['coverage', 'incidence', 'cases', 'introduction', 'schedule'])
        AS sheets (table_name)
)
SELECT table_name, stage, count(fate) FILTER (
    stage IN ('raw', fate) OR (stage = 'country_level' AND fate NOT IN ('footer', 'not_country'))
) AS n_rows
FROM stages
LEFT JOIN fates USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'dim_country', 'known_region', count(who_region) FROM dim_country
UNION ALL
SELECT 'dim_country', 'final', count(*) FROM dim_country
UNION ALL
SELECT 'dim_antigen', 'final', count(*) FROM dim_antigen
UNION ALL
SELECT 'dim_disease', 'final', count(*) FROM dim_disease
UNION ALL
SELECT 'dim_vaccine', 'final', count(*) FROM dim_vaccine

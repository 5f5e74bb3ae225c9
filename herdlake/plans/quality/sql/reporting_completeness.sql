-- The share of countries that report each antigen or disease, in every year of its table.
WITH reports AS (
    SELECT * FROM (
        SELECT 'fact_coverage' AS table_name, country_code, year, antigen_code AS item_code, coverage_category
        FROM fact_coverage
        UNION ALL
        SELECT 'fact_incidence', country_code, year, disease_code, NULL FROM fact_incidence
        UNION ALL
        SELECT 'fact_reported_cases', country_code, year, disease_code, NULL FROM fact_reported_cases
    )
    WHERE country_code IS NOT NULL AND year IS NOT NULL AND item_code IS NOT NULL
),
in_series AS (
    SELECT * FROM reports
    UNION
    SELECT * REPLACE (NULL AS coverage_category) FROM reports
)
SELECT
    table_name,
    item_code,
    coverage_category,
    years.year,
    count(*) FILTER (in_series.year = years.year) AS n_reporting,
    (SELECT count(country_code) FROM dim_country) AS n_countries,
    n_reporting / (SELECT count(country_code) FROM dim_country) AS share_reporting
FROM in_series
JOIN (SELECT DISTINCT table_name, year FROM reports) AS years USING (table_name)
GROUP BY table_name, item_code, coverage_category, years.year

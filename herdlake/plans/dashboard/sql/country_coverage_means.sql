-- Mean reconciled coverage per country, antigen and year.
SELECT
    country_code,
    country_name,
    who_region,
    antigen_code,
    year,
    latest_year,
    avg(coverage) AS avg_coverage
FROM located_wuenic
WHERE country_code IS NOT NULL AND antigen_code IS NOT NULL AND year IS NOT NULL
GROUP BY ALL

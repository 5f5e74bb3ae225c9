-- Each series' low in 2020 and 2021, and the first later year back at its 2019 level.
WITH yearly AS (
    SELECT country_code, antigen_code, year, avg(coverage) AS value
    FROM fact_coverage
    WHERE coverage_category = 'WUENIC' AND year IS NOT NULL
    GROUP BY ALL
),
dips AS (
    SELECT
        country_code,
        antigen_code,
        min(value) FILTER (year = 2019) AS baseline,
        min(value) FILTER (year IN (2020, 2021)) AS low_coverage,
        if(min(value) FILTER (year = 2020) <= low_coverage + 1e-9, 2020, 2021) AS low_year
    FROM yearly
    GROUP BY country_code, antigen_code
    HAVING baseline IS NOT NULL AND low_coverage IS NOT NULL
)
SELECT
    country_code,
    antigen_code,
    baseline,
    low_year,
    low_coverage,
    CASE
        WHEN low_coverage >= baseline - 1e-9 THEN 'no_dip'
        WHEN max(value) FILTER (year > low_year) >= baseline - 1e-9 THEN 'recovered'
        WHEN count(*) FILTER (year > low_year) = 0 THEN 'unknown'
        ELSE 'not_recovered'
    END AS status,
    if(status = 'recovered', min(year) FILTER (year > low_year AND value >= baseline - 1e-9), NULL)
        AS recovery_year,
    max(year) AS latest_year,
    arg_max(value, year) AS latest_coverage
FROM dips
JOIN yearly USING (country_code, antigen_code)
GROUP BY country_code, antigen_code, baseline, low_year, low_coverage

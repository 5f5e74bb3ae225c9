-- Each country's ten-year measles trend, carried to 2030.
WITH points AS (
    SELECT country_code, year, avg_coverage
    FROM country_coverage_means
    WHERE antigen_code = 'MCV1'
    QUALIFY year > max(year) OVER () - 10
),
lines AS (
    SELECT
        country_code,
        count(*) AS n_years,
        regr_slope(avg_coverage, year) AS slope,
        avg(avg_coverage) + slope * (2030 - avg(year)) AS at_2030
    FROM points
    GROUP BY country_code
    HAVING count(*) >= 2
)
SELECT
    country_code,
    n_years,
    round(slope, 6) AS slope,
    least(greatest(at_2030, 0), 100) AS projected_2030,
    at_2030 >= 95 - 1e-9 AS on_track
FROM lines

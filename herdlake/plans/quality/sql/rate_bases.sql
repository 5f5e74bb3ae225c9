-- The rate bases of each disease.
SELECT
    disease_code,
    denominator,
    count(*) AS n_rows,
    count(DISTINCT country_code) AS n_countries,
    min(year) AS first_year,
    max(year) AS last_year,
    count(denominator) OVER (PARTITION BY disease_code) > 1 AS mixed
FROM fact_incidence
WHERE disease_code IS NOT NULL
GROUP BY disease_code, denominator

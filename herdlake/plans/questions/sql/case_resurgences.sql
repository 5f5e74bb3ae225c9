-- Runs of years in which a country's cases passed their high of the five years before.
WITH yearly AS (
    SELECT country_code, disease_code, year, sum(cases) AS total
    FROM fact_reported_cases
    WHERE country_code IS NOT NULL AND disease_code IS NOT NULL AND year IS NOT NULL AND cases IS NOT NULL
    GROUP BY ALL
),
resurgent AS (
    SELECT own.*, avg(earlier.total) AS usual
    FROM yearly AS own
    JOIN yearly AS earlier USING (country_code, disease_code)
    WHERE own.year::BIGINT - earlier.year BETWEEN 1 AND 5
    GROUP BY ALL
    HAVING count(*) >= 3 AND own.total > max(earlier.total)
),
numbered AS (
    SELECT *, year - row_number() OVER (PARTITION BY country_code, disease_code ORDER BY year) AS episode
    FROM resurgent
)
SELECT
    country_code,
    disease_code,
    min(year) AS first_year,
    max(year) AS last_year,
    arg_min(usual, year) AS baseline_cases,
    max(total)::DOUBLE AS peak_cases,
    sum(total)::DOUBLE AS episode_cases
FROM numbered
GROUP BY country_code, disease_code, episode

-- Cases in each country's first and last year of a disease.
WITH marked AS (
    SELECT *, year = min(year) OVER series AS is_first, year = max(year) OVER series AS is_last
    FROM fact_reported_cases
    WHERE country_code IS NOT NULL AND disease_code IS NOT NULL
    WINDOW series AS (PARTITION BY country_code, disease_code)
)
SELECT
    disease_code,
    coalesce(sum(cases) FILTER (is_first), 0)::BIGINT AS cases_first_year,
    coalesce(sum(cases) FILTER (is_last), 0)::BIGINT AS cases_last_year
FROM marked
GROUP BY ALL

-- Countries that have introduced each vaccine, by region and year.
WITH adopters AS (
    SELECT vaccine_description, who_region, country_code, min(intro_year) AS first_year
    FROM yes_reports
    JOIN dim_country USING (country_code)
    WHERE vaccine_description IS NOT NULL AND who_region IS NOT NULL AND intro_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    vaccine_description,
    who_region,
    year,
    count(*) FILTER (first_year = year) AS new_countries,
    count(*) FILTER (first_year <= year) AS cumulative_countries
FROM adopters
JOIN (SELECT DISTINCT vaccine_description, first_year AS year FROM adopters)
    USING (vaccine_description)
GROUP BY ALL

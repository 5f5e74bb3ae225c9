-- The span and mean year of Yes reports per region and vaccine.
SELECT
    who_region,
    vaccine_description,
    min(intro_year) AS earliest_intro,
    max(intro_year) AS latest_intro,
    round(avg(intro_year) + 1e-9, 1) AS avg_intro_year
FROM yes_reports
JOIN dim_country USING (country_code)
GROUP BY ALL

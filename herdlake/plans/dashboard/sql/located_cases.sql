-- The cases fact with the name and region of each row's country.
SELECT * FROM fact_reported_cases LEFT JOIN dim_country USING (country_code)

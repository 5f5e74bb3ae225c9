-- The coverage fact with the name and region of each row's country.
SELECT * FROM fact_coverage LEFT JOIN dim_country USING (country_code)

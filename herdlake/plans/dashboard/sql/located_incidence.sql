-- The incidence fact with the name and region of each row's country.
SELECT * FROM fact_incidence LEFT JOIN dim_country USING (country_code)

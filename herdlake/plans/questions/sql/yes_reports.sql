-- Every year in which a country reported having a vaccine.
SELECT country_code, vaccine_description, year AS intro_year
FROM fact_vaccine_introduction
WHERE introduced = 'Yes'

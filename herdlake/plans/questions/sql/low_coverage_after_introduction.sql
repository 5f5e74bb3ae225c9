-- Coverage under 50%, once for every Yes of its country so far.
SELECT country_name, who_region, antigen_code, year, coverage
FROM (SELECT * FROM fact_coverage WHERE coverage < 50)
JOIN yes_reports USING (country_code)
JOIN dim_country USING (country_code)
WHERE intro_year <= year

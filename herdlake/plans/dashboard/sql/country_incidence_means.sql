-- Mean incidence per country, disease and year.
SELECT country_code, disease_code, year, avg(incidence_rate) AS avg_incidence
FROM fact_incidence
GROUP BY ALL

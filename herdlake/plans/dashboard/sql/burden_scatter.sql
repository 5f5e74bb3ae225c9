-- DTP3 coverage against pertussis incidence per country and year.
SELECT country_code, year, country_name, who_region, avg_coverage, avg_incidence
FROM country_coverage_means
JOIN country_incidence_means USING (country_code, year)
WHERE antigen_code = 'DTPCV3' AND disease_code = 'PERTUSSIS'

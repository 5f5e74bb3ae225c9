-- DTP3 coverage beside pertussis incidence.
SELECT country_code, year, coverage AS dtpcv3_coverage, incidence_rate AS pertussis_incidence
FROM (SELECT * FROM fact_coverage WHERE antigen_code = 'DTPCV3')
JOIN (SELECT * FROM fact_incidence WHERE disease_code = 'PERTUSSIS') USING (country_code, year)

-- Mean first-dose measles coverage per year.
SELECT year, round(avg(coverage) + 1e-9, 2) AS avg_measles_coverage
FROM fact_coverage
WHERE antigen_code = 'MCV1'
GROUP BY ALL

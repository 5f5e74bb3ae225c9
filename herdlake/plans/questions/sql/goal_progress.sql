-- Mean coverage per year under any code for a first measles dose.
SELECT year, round(avg(coverage) + 1e-9, 2) AS avg_measles_coverage
FROM fact_coverage
WHERE regexp_matches(antigen_code, 'MCV1', 'i')
GROUP BY ALL

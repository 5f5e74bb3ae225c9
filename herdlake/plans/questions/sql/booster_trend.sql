-- Mean booster coverage per year.
SELECT year, round(avg(coverage) + 1e-9, 2) AS avg_booster_coverage
FROM fact_coverage
WHERE antigen_code = 'DIPHCV4'
GROUP BY ALL

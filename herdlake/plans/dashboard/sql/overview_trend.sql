-- Mean coverage per year of the three core antigens.
SELECT year, antigen_code, avg(coverage) AS avg_coverage
FROM located_wuenic
WHERE antigen_code IN ('DTPCV3', 'MCV1', 'BCG') AND year IS NOT NULL
GROUP BY ALL

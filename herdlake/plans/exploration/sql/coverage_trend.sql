-- Mean coverage per year of three core antigens and the booster.
SELECT year, antigen, coverage_category, avg(coverage) AS avg_coverage
FROM coverage_frame
WHERE year IS NOT NULL AND (
    (coverage_category = 'WUENIC' AND antigen IN ('DTPCV3', 'MCV1', 'BCG'))
    OR (coverage_category = 'ADMIN' AND antigen = 'DIPHCV4')
)
GROUP BY ALL

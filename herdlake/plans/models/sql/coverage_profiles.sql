-- The latest-year coverage profile of each country that has a complete one.
SELECT
    country_code,
    avg(coverage) FILTER (antigen_code = 'DTPCV1') AS dtpcv1,
    avg(coverage) FILTER (antigen_code = 'DTPCV3') AS dtpcv3,
    avg(coverage) FILTER (antigen_code = 'MCV1') AS mcv1,
    avg(coverage) FILTER (antigen_code = 'HEPB3') AS hepb3
FROM located_wuenic
WHERE year = latest_year AND country_code IS NOT NULL
GROUP BY country_code
HAVING dtpcv1 + dtpcv3 + mcv1 + hepb3 IS NOT NULL

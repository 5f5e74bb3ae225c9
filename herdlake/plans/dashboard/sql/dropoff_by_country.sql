-- Mean first-dose minus mean third-dose coverage per country in the latest year.
SELECT
    country_code,
    country_name,
    who_region,
    avg(coverage) FILTER (antigen_code = 'DTPCV1') AS dose1_coverage,
    avg(coverage) FILTER (antigen_code = 'DTPCV3') AS dose3_coverage,
    dose1_coverage - dose3_coverage AS drop_off_pp
FROM located_wuenic
WHERE year = latest_year AND country_code IS NOT NULL AND antigen_code IN ('DTPCV1', 'DTPCV3')
GROUP BY country_code, country_name, who_region

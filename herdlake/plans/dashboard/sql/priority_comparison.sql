-- BCG beside HepB3 coverage per region and year.
SELECT
    who_region,
    year,
    avg(coverage) FILTER (antigen_code = 'BCG') AS bcg_coverage,
    avg(coverage) FILTER (antigen_code = 'HEPB3') AS hepb3_coverage
FROM located_wuenic
WHERE antigen_code IN ('BCG', 'HEPB3') AND country_code IS NOT NULL AND year IS NOT NULL
GROUP BY ALL

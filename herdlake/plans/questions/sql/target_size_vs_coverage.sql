-- DTP3 coverage beside the size of its target.
SELECT country_code, year, target_number, coverage
FROM fact_coverage
WHERE antigen_code = 'DTPCV3' AND target_number IS NOT NULL

-- Mean BCG and HepB3 coverage per region in the latest year.
SELECT who_region, antigen_code, round(avg(coverage) + 1e-9, 2) AS avg_coverage
FROM latest_coverage_figures
JOIN dim_country USING (country_code)
WHERE antigen_code IN ('BCG', 'HEPB3')
GROUP BY ALL

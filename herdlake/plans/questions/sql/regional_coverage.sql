-- Mean DTP3 coverage per region in the latest year.
SELECT
    who_region,
    round(avg(coverage) + 1e-9, 2) AS avg_coverage,
    count(DISTINCT country_code) AS n_countries
FROM latest_coverage_figures
JOIN dim_country USING (country_code)
WHERE antigen_code = 'DTPCV3'
GROUP BY ALL

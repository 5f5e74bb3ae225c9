-- Mean DTP3 coverage per region in 2023, over the countries that a load accepts.
SELECT who_region, round(avg(coverage) + 1e-9, 1) AS avg_coverage
FROM fact_coverage
JOIN dim_country USING (country_code)
WHERE country_name IS NOT NULL AND antigen_code = 'DTPCV3' AND year = 2023
GROUP BY ALL

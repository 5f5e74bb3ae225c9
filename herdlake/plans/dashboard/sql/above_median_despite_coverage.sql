-- Measles incidence above the year's median in spite of high coverage.
SELECT country_code, year, country_name, who_region, avg_coverage, avg_incidence, global_median
FROM country_coverage_means
JOIN country_incidence_means USING (country_code, year)
JOIN (
    SELECT disease_code, year, median(incidence_rate) AS global_median
    FROM fact_incidence
    GROUP BY ALL
) USING (disease_code, year)
WHERE antigen_code = 'MCV1' AND disease_code = 'MEASLES'
    AND avg_coverage >= 90 - 1e-9 AND avg_incidence > global_median + 1e-9

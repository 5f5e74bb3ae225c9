-- Pertussis in spite of at least 90% DTP3 coverage.
SELECT
    country_code,
    country_name,
    year,
    dtpcv3_coverage AS coverage_pct,
    pertussis_incidence AS incidence_rate
FROM coverage_incidence_pairs
JOIN dim_country USING (country_code)
WHERE dtpcv3_coverage >= 90 AND pertussis_incidence > 0

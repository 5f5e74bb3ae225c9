-- DTP3 coverage against pertussis incidence, with the overall correlation.
SELECT
    country_code,
    year,
    who_region,
    coverage,
    incidence_rate,
    round(nullif(corr(coverage, incidence_rate) OVER (), 'NaN'), 3) AS correlation
FROM wuenic_frame
JOIN incidence_frame USING (code, year)
LEFT JOIN analysis_countries USING (country_code)
WHERE antigen = 'DTPCV3' AND disease = 'PERTUSSIS'

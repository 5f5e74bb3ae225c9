-- The correlation of the two yearly means.
SELECT
    count(*) AS n_years,
    round(nullif(corr(avg_coverage, avg_incidence), 'NaN'), 3) AS correlation
FROM coverage_incidence_trend
WHERE COLUMNS(*) IS NOT NULL

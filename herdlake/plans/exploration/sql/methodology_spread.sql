-- Box statistics of DTP3 coverage per methodology.
WITH boxed AS (
    SELECT
        coverage_category,
        coverage,
        quantile_cont(coverage, 0.25) OVER box AS q1,
        quantile_cont(coverage, 0.5) OVER box AS median,
        quantile_cont(coverage, 0.75) OVER box AS q3,
        greatest(q1 - coverage, coverage - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM coverage_frame
    WHERE antigen = 'DTPCV3' AND coverage_category IS NOT NULL
    WINDOW box AS (PARTITION BY coverage_category)
)
SELECT
    coverage_category,
    count(*) AS n_values,
    q1,
    median,
    q3,
    least(q1, min(coverage) FILTER (NOT is_outlier)) AS whisker_low,
    greatest(q3, max(coverage) FILTER (NOT is_outlier)) AS whisker_high,
    count(*) FILTER (is_outlier) AS n_outliers
FROM boxed
GROUP BY coverage_category, q1, median, q3

-- Administrative and official figures against the reconciled estimate.
WITH means AS (
    SELECT country_code, year, antigen_code, coverage_category, avg(coverage) AS mean
    FROM fact_coverage
    GROUP BY ALL
)
SELECT
    antigen_code,
    reported.coverage_category,
    count(*) AS n_pairs,
    avg(reported.mean - reconciled.mean) AS mean_gap,
    avg(abs(reported.mean - reconciled.mean)) AS mean_abs_gap
FROM means AS reported
JOIN means AS reconciled USING (country_code, year, antigen_code)
WHERE reported.coverage_category IN ('ADMIN', 'OFFICIAL')
    AND reconciled.coverage_category = 'WUENIC'
GROUP BY ALL

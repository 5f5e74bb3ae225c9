-- Coverage figures that their own doses and target contradict.
SELECT
    * EXCLUDE (coverage_category_description),
    if(target_number > 0, 100 * doses::DOUBLE / target_number, NULL) AS implied_coverage,
    CASE
        WHEN target_number <= 0 OR doses < 0 THEN 'bad_counts'
        WHEN abs(coverage - least(implied_coverage, 100)) > 0.5 + 1e-9 THEN 'mismatch'
        WHEN doses > target_number THEN 'over_target'
    END AS problem
FROM fact_coverage
WHERE target_number IS NOT NULL AND doses IS NOT NULL AND problem IS NOT NULL

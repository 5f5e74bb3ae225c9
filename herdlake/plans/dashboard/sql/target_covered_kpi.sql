-- The percentage of its target that DTP3 reached in the latest administrative year.
SELECT
    antigen_code,
    ((20000 * sum(doses) + sign(sum(doses)) * sum(target_number))
        // (2 * sum(target_number))) / 100 AS pct_target_covered
FROM (
    SELECT * FROM fact_coverage WHERE coverage_category = 'ADMIN' QUALIFY year = max(year) OVER ()
)
WHERE antigen_code = 'DTPCV3' AND target_number > 0
GROUP BY ALL

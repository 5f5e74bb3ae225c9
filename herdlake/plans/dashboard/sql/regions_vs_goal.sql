-- Latest-year coverage per antigen and region beside the goal.
SELECT
    antigen_code,
    who_region,
    avg(coverage) AS avg_coverage,
    95::DOUBLE AS goal,
    95 - avg(coverage) AS gap_to_goal
FROM located_wuenic
WHERE year = latest_year AND country_code IS NOT NULL AND antigen_code IS NOT NULL
GROUP BY antigen_code, who_region

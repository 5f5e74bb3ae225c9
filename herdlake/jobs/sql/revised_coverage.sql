-- The coverage fact with the last release of each figure applied.
WITH winners AS (
    SELECT * EXCLUDE (released_at)
    FROM coverage_releases
    QUALIFY row_number() OVER (
        PARTITION BY country_code, year, antigen_code, coverage_category
        ORDER BY released_at DESC, update_id DESC
    ) = 1
)
SELECT coverage_id, NULL::BIGINT AS update_id, * EXCLUDE (coverage_id)
FROM fact_coverage
ANTI JOIN winners USING (country_code, year, antigen_code, coverage_category)
UNION ALL BY NAME
SELECT * FROM winners WHERE coverage IS NOT NULL

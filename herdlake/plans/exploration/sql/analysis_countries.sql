-- Name and region of every code that has a figure in the frames.
WITH members AS (
    SELECT code, name
    FROM (
        SELECT 1 AS priority, row_no, code, name FROM coverage_frame
        UNION ALL
        SELECT 2, row_no, code, name FROM incidence_frame
        UNION ALL
        SELECT 3, row_no, code, name FROM cases_frame
    )
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY priority, row_no) = 1
)
SELECT code AS country_code, name AS country_name, who_region
FROM members
LEFT JOIN analysis_regions AS regions ON code IS NOT DISTINCT FROM regions.country_code

-- The antigens that reach most and least of their target.
WITH latest AS (
    SELECT * FROM coverage_frame WHERE coverage_category = 'ADMIN' QUALIFY year = max(year) OVER ()
),
reach AS (
    SELECT antigen, 100 * sum(coalesce(doses, 0)) / sum(target_number) AS pct_covered
    FROM latest
    WHERE antigen IS NOT NULL
    GROUP BY antigen
    HAVING sum(target_number) > 0
)
SELECT 'top' AS side, (row_number() OVER (ORDER BY pct_covered DESC, antigen))::INT AS place, *
FROM reach
QUALIFY place <= 8
UNION ALL
SELECT 'bottom', (row_number() OVER (ORDER BY pct_covered, antigen))::INT AS place, *
FROM reach
QUALIFY place <= 8

-- The coverage rows of the last year that has any.
SELECT * FROM fact_coverage QUALIFY year = max(year) OVER ()

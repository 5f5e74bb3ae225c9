-- Each cleaned coverage figure once.
SELECT DISTINCT * EXCLUDE (coverage_id) FROM fact_coverage

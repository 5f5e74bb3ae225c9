-- The reconciled coverage series, with its last year.
SELECT *, max(year) OVER () AS latest_year FROM located_coverage WHERE coverage_category = 'WUENIC'

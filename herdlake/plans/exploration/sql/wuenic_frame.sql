-- The reconciled series of the coverage frame.
SELECT *, code AS country_code FROM coverage_frame WHERE coverage_category = 'WUENIC'

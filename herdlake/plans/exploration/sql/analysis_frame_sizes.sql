-- The rows of each frame and view.
SELECT 'coverage' AS frame, count(*) AS n_rows FROM coverage_frame
UNION ALL
SELECT 'incidence', count(*) FROM incidence_frame
UNION ALL
SELECT 'cases', count(*) FROM cases_frame
UNION ALL
SELECT 'introduction', count(*) FROM introduction_frame
UNION ALL
SELECT 'schedule', count(*) FROM schedule_frame
UNION ALL
SELECT 'coverage_wuenic', count(*) FROM wuenic_frame
UNION ALL
SELECT 'coverage_admin', count(*) FROM coverage_frame WHERE coverage_category = 'ADMIN'
UNION ALL
SELECT 'countries', count(*) FROM analysis_countries
UNION ALL
SELECT 'countries_with_region', count(who_region) FROM analysis_countries

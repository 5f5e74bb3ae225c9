-- The ten highest measles counts of the latest measles year.
WITH latest AS (
    SELECT * FROM cases_frame WHERE disease = 'MEASLES' QUALIFY year = max(year) OVER ()
)
SELECT
    (row_number() OVER (ORDER BY cases DESC, latest.row_no, mcv1.row_no))::INT AS place,
    code AS country_code,
    country_name,
    year,
    cases,
    coverage,
    coalesce(round_even(coverage, 0)::INT || '%', 'n/a') AS coverage_label
FROM latest
LEFT JOIN (SELECT * FROM wuenic_frame WHERE antigen = 'MCV1') AS mcv1 USING (code, year)
JOIN analysis_countries ON code = analysis_countries.country_code
QUALIFY place <= 10

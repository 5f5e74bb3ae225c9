-- The five frames, one under the other.
SELECT *
FROM (
    SELECT 'coverage', row_no, code, year, antigen, coverage_category, coverage, NULL::BOOLEAN
    FROM coverage_frame
    UNION ALL
    SELECT 'incidence', row_no, code, year, disease, NULL, incidence_rate, NULL FROM incidence_frame
    UNION ALL
    SELECT 'cases', row_no, code, year, disease, NULL, cases, NULL FROM cases_frame
    UNION ALL
    SELECT 'introduction', row_no, iso_3_code, year, description, NULL, NULL, introduced
    FROM introduction_frame
    UNION ALL
    SELECT 'schedule', row_no, iso_3_code, year, vaccinecode, NULL, NULL, NULL FROM schedule_frame
) AS frames (frame, row_no, country_code, year, item, coverage_category, measure, introduced)

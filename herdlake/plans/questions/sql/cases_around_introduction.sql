-- Every Yes with its country's case counts within five years.
SELECT
    yes_reports.*,
    year AS case_year,
    disease_code,
    cases,
    year - intro_year AS years_since_introduction
FROM yes_reports
JOIN fact_reported_cases USING (country_code)
WHERE abs(year::BIGINT - intro_year) <= 5

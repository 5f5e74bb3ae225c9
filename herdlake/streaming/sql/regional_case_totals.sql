-- Cases and distinct reports per region, disease and year.
SELECT who_region, disease_code, year, sum(cases)::BIGINT AS total_cases, count(*) AS n_reports
FROM (SELECT DISTINCT * EXCLUDE (case_id) FROM fact_reported_cases WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN country_regions USING (country_code)
GROUP BY ALL

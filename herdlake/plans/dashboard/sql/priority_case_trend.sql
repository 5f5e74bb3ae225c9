-- Measles and polio cases per year.
SELECT disease_code, year, sum(cases)::BIGINT AS total_cases
FROM fact_reported_cases
WHERE disease_code IN ('MEASLES', 'POLIO') AND year IS NOT NULL
GROUP BY ALL

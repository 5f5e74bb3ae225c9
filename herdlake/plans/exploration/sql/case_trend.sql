-- Measles cases per year.
SELECT year, sum(cases) AS total_cases
FROM cases_frame
WHERE disease = 'MEASLES' AND year IS NOT NULL
GROUP BY ALL

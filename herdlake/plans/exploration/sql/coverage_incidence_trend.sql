-- Yearly means of measles coverage and incidence.
SELECT *
FROM (
    SELECT year, avg(coverage) AS avg_coverage FROM wuenic_frame WHERE antigen = 'MCV1' GROUP BY ALL
)
FULL JOIN (
    SELECT year, avg(incidence_rate) AS avg_incidence
    FROM incidence_frame
    WHERE disease = 'MEASLES'
    GROUP BY ALL
) USING (year)
WHERE year IS NOT NULL

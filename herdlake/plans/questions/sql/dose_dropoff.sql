-- Every first DTP dose against every third dose of its country and year.
WITH pairs AS (
    SELECT country_code, year, first.coverage AS dose1_coverage, third.coverage AS dose3_coverage
    FROM (SELECT * FROM fact_coverage WHERE antigen_code = 'DTPCV1') AS first
    JOIN (SELECT * FROM fact_coverage WHERE antigen_code = 'DTPCV3') AS third
        USING (country_code, year)
)
SELECT *, round((dose1_coverage - dose3_coverage)::DECIMAL(18, 9), 2)::DOUBLE AS drop_off_pp
FROM pairs

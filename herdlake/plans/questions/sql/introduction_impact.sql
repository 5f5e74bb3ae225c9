-- Mean cases in the five years before and after a first Yes, summed over countries.
WITH firsts AS (
    SELECT country_code, vaccine_description, min(intro_year)::BIGINT AS first_year
    FROM yes_reports
    GROUP BY ALL
),
means AS (
    SELECT
        country_code,
        vaccine_description,
        disease_code,
        avg(cases) FILTER (year - first_year BETWEEN -5 AND -1) AS before,
        avg(cases) FILTER (year - first_year BETWEEN 1 AND 5) AS after
    FROM firsts
    JOIN fact_reported_cases USING (country_code)
    GROUP BY ALL
)
SELECT
    vaccine_description,
    disease_code,
    count(*) AS n_countries,
    sum(before) AS cases_before,
    sum(after) AS cases_after,
    sum(after) / nullif(sum(before), 0) AS after_to_before
FROM means
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL

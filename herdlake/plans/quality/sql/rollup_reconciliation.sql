-- Each supplied regional or global figure beside what the country rows give.
WITH tidied AS (
    SELECT
        sheet, row_no, year, coverage, target_number, doses, incidence_rate, cases,
        nullif(nullif(nullif(regexp_replace(
            COLUMNS(['geo_group', 'code', 'antigen', 'disease', 'coverage_category', 'denominator']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan'), 'None') AS "\0"
    FROM rollups
),
supplied_figures AS (
    SELECT *, coalesce(antigen, disease) AS item_code
    FROM tidied UNPIVOT (supplied FOR measure IN (coverage, target_number, doses, incidence_rate, cases))
    WHERE geo_group IN ('WHO_REGIONS', 'GLOBAL')
),
country_figures AS (
    SELECT * FROM (
        SELECT country_code, year, antigen_code AS item_code, coverage_category AS detail,
               coverage, target_number::DOUBLE AS target_number, doses::DOUBLE AS doses
        FROM fact_coverage
        UNION ALL BY NAME
        SELECT country_code, year, disease_code AS item_code, denominator AS detail, incidence_rate
        FROM fact_incidence
        UNION ALL BY NAME
        SELECT country_code, year, disease_code AS item_code, '' AS detail, cases::DOUBLE AS cases
        FROM fact_reported_cases
    ) UNPIVOT (value FOR measure IN (coverage, target_number, doses, incidence_rate, cases))
    JOIN dim_country USING (country_code)
)
SELECT
    s.sheet, s.row_no, s.measure, s.geo_group, s.code, s.year, s.item_code, s.coverage_category,
    s.denominator, s.supplied,
    count(DISTINCT c.country_code) AS n_countries,
    if(s.measure IN ('coverage', 'incidence_rate'), avg(c.value), sum(c.value)) AS computed,
    computed / nullif(s.supplied, 0) AS ratio,
    n_countries = 0 OR (s.measure NOT IN ('coverage', 'incidence_rate') AND computed < s.supplied)
        AS incomplete
FROM supplied_figures AS s
LEFT JOIN country_figures AS c
    ON c.measure = s.measure AND c.year = s.year AND c.item_code = s.item_code
    AND c.detail = if(s.sheet = 'cases', '', coalesce(s.coverage_category, s.denominator))
    AND (s.geo_group = 'GLOBAL' OR c.who_region = s.code)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10

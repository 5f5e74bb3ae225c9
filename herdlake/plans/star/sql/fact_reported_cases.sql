-- Reported cases, numbered in file order.
SELECT
    row_number() OVER (ORDER BY row_no) AS case_id,
    code AS country_code,
    year,
    disease AS disease_code,
    try_cast(round(cases) AS BIGINT) AS cases
FROM cleaned_cases

-- Incidence rates, numbered in file order.
SELECT
    row_number() OVER (ORDER BY row_no) AS incidence_id,
    code AS country_code,
    year,
    disease AS disease_code,
    denominator,
    incidence_rate
FROM cleaned_incidence

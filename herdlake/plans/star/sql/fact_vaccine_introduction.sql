-- Yearly introduction status, numbered in file order.
SELECT
    row_number() OVER (ORDER BY row_no) AS intro_id,
    iso_3_code AS country_code,
    year,
    description AS vaccine_description,
    intro AS introduced
FROM cleaned_introduction

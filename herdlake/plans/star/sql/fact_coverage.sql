-- Coverage figures, numbered in file order.
SELECT
    row_number() OVER (ORDER BY row_no) AS coverage_id,
    code AS country_code,
    year,
    antigen AS antigen_code,
    coverage_category,
    coverage_category_description,
    try_cast(round(target_number) AS BIGINT) AS target_number,
    try_cast(round(doses) AS BIGINT) AS doses,
    coverage
FROM cleaned_coverage

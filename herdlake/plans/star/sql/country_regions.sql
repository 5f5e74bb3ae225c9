-- The region in the first row of each code in the cleaned sheets.
SELECT iso_3_code AS country_code, who_region
FROM (
    SELECT 1 AS priority, row_no, iso_3_code, who_region FROM cleaned_introduction
    UNION ALL
    SELECT 2, row_no, iso_3_code, who_region FROM cleaned_schedule
)
QUALIFY row_number() OVER (PARTITION BY iso_3_code ORDER BY priority, row_no) = 1

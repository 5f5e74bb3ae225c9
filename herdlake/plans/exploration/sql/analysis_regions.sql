-- The region in the first row of each code in the frames.
SELECT iso_3_code AS country_code, who_region
FROM (
    SELECT 1 AS priority, row_no, iso_3_code, who_region FROM introduction_frame
    UNION ALL
    SELECT 2, row_no, iso_3_code, who_region FROM schedule_frame
)
QUALIFY row_number() OVER (PARTITION BY iso_3_code ORDER BY priority, row_no) = 1

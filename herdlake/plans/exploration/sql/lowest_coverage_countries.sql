-- The ten lowest DTP3 figures of the latest year.
SELECT
    (row_number() OVER (ORDER BY coverage, row_no))::INT AS place,
    analysis_countries.*,
    coverage
FROM latest_wuenic_frame
JOIN analysis_countries USING (country_code)
WHERE antigen = 'DTPCV3'
QUALIFY place <= 10

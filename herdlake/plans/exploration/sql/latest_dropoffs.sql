-- Every first DTP dose minus every third dose of its country in the latest year.
SELECT country_code, country_name, who_region, first.coverage - third.coverage AS dropoff
FROM latest_wuenic_frame AS first
JOIN latest_wuenic_frame AS third USING (country_code)
LEFT JOIN analysis_countries USING (country_code)
WHERE first.antigen = 'DTPCV1' AND third.antigen = 'DTPCV3'

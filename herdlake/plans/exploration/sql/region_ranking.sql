-- Mean latest-year coverage per antigen and region.
SELECT antigen, who_region, avg(coverage) AS avg_coverage
FROM latest_wuenic_frame
JOIN analysis_countries USING (country_code)
WHERE antigen IN ('DTPCV3', 'BCG', 'HEPB3') AND who_region IS NOT NULL
GROUP BY ALL

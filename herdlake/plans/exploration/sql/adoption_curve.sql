-- The running total of HPV Yes reports per region.
WITH reports AS (
    SELECT countries.who_region, year
    FROM introduction_frame
    JOIN analysis_countries AS countries ON iso_3_code = country_code
    WHERE introduced AND description ILIKE '%HPV%'
        AND countries.who_region IS NOT NULL AND year IS NOT NULL
),
curves AS (
    SELECT
        who_region,
        list(year) AS years,
        unnest((SELECT list(DISTINCT year) FROM reports)) AS year
    FROM reports
    GROUP BY who_region
)
SELECT
    who_region,
    year,
    len([y FOR y IN years IF y = year]) AS new_reports,
    len([y FOR y IN years IF y <= year]) AS cumulative_reports
FROM curves

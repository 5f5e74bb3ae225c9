-- The overview cards for the world (null region) and each region.
WITH cards AS (
    SELECT
        who_region,
        latest_year,
        avg(coverage) FILTER (year = latest_year) AS avg_coverage,
        count(DISTINCT country_code) FILTER (year = latest_year AND coverage < 80) AS below,
        avg(coverage) FILTER (year = latest_year - 1) AS year_before
    FROM (
        SELECT * REPLACE (unnest(if(who_region IS NULL, [NULL], [NULL, who_region])) AS who_region)
        FROM located_wuenic
    )
    GROUP BY ALL
)
SELECT
    who_region,
    latest_year AS year,
    avg_coverage,
    (
        SELECT sum(cases)::BIGINT
        FROM located_cases AS reported
        WHERE reported.year = cards.latest_year
            AND (cards.who_region IS NULL OR reported.who_region = cards.who_region)
    ) AS total_cases,
    below AS countries_below_80,
    avg_coverage - year_before AS yoy_change
FROM cards
WHERE avg_coverage IS NOT NULL

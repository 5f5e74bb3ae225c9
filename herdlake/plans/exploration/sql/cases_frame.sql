-- The lightly wrangled cases sheet.
SELECT * REPLACE (
    try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year
)
FROM raw_cases
WHERE geo_group = 'COUNTRIES' AND NOT isnan(cases)

-- The lightly wrangled incidence sheet.
SELECT * REPLACE (
    try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year
)
FROM raw_incidence
WHERE geo_group = 'COUNTRIES' AND NOT isnan(incidence_rate)

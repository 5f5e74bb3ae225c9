-- The lightly wrangled coverage sheet.
SELECT * REPLACE (
    try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year,
    if(isnan(target_number), NULL, target_number) AS target_number,
    if(isnan(doses), NULL, doses) AS doses,
    least(greatest(coverage, 0), 100) AS coverage
)
FROM raw_coverage
WHERE geo_group = 'COUNTRIES' AND NOT isnan(coverage)

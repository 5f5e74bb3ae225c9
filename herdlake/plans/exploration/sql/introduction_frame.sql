-- The lightly wrangled introduction sheet.
SELECT
    * EXCLUDE (year),
    try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year,
    regexp_full_match(lower(intro), '[\s\v\x85\pZ]*yes[\s\v\x85\pZ]*') IS TRUE AS introduced
FROM raw_introduction
WHERE NOT starts_with(iso_3_code, 'Created:')

-- The lightly wrangled schedule sheet.
SELECT * REPLACE (
    try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year,
    if(isnan(schedulerounds), NULL, schedulerounds) AS schedulerounds
)
FROM raw_schedule
WHERE NOT starts_with(iso_3_code, 'Created:')

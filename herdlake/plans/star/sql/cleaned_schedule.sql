-- The rows of the schedule sheet that survive cleaning.
WITH typed AS (
    SELECT
        row_no,
        nullif(nullif(nullif(regexp_replace(
            COLUMNS(['iso_3_code', 'countryname', 'who_region', 'vaccinecode',
                     'vaccine_description', 'targetpop', 'targetpop_description', 'geoarea',
                     'ageadministered', 'sourcecomment']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan'), 'None') AS "\0",
        try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year,
        if(isnan(schedulerounds), NULL, schedulerounds) AS schedulerounds
    FROM raw_schedule
    WHERE NOT starts_with(iso_3_code, 'Created:')
),
marked AS (
    SELECT * REPLACE (
        coalesce(targetpop, 'NOT_SPECIFIED') AS targetpop,
        coalesce(ageadministered, 'NOT_SPECIFIED') AS ageadministered
    )
    FROM typed
)
SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM marked GROUP BY ALL

-- The rows of the cases sheet that survive cleaning.
WITH typed AS (
    SELECT
        row_no,
        nullif(nullif(nullif(regexp_replace(
            COLUMNS(['code', 'name', 'disease', 'disease_description']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan'), 'None') AS "\0",
        try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year,
        if(isnan(cases), NULL, cases) AS cases
    FROM raw_cases
    WHERE geo_group = 'COUNTRIES'
),
names AS (
    SELECT code, arg_min(name, row_no) AS earliest FROM typed WHERE name IS NOT NULL GROUP BY code
),
repaired AS (
    SELECT typed.* REPLACE (
        coalesce(name, earliest) AS name
    )
    FROM typed
    LEFT JOIN names ON typed.code IS NOT DISTINCT FROM names.code
    WHERE cases IS NOT NULL
)
SELECT min(row_no) AS row_no, code, name, year, * EXCLUDE (row_no, code, name, year)
FROM repaired
GROUP BY ALL

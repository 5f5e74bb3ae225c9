-- The rows of the introduction sheet that survive cleaning.
WITH typed AS (
    SELECT
        row_no,
        nullif(nullif(nullif(regexp_replace(
            COLUMNS(['iso_3_code', 'countryname', 'who_region', 'description', 'intro']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan'), 'None') AS "\0",
        try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year
    FROM raw_introduction
    WHERE NOT starts_with(iso_3_code, 'Created:')
),
flagged AS (
    SELECT * REPLACE (CASE lower(intro) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS intro)
    FROM typed
)
SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM flagged GROUP BY ALL

-- The cleaned later releases that name their figure in full, each once.
WITH typed AS (
    SELECT
        update_id,
        released_at,
        nullif(nullif(nullif(regexp_replace(
            COLUMNS(['code', 'antigen', 'coverage_category', 'coverage_category_description']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan'), 'None') AS "\0",
        try_cast(regexp_extract(year, '^[\s\pZ]*([+-]?\d+)(\.0*)?[\s\pZ]*$', 1) AS INT) AS year,
        try_cast(round(target_number) AS BIGINT) AS target_number,
        try_cast(round(doses) AS BIGINT) AS doses,
        CASE WHEN NOT isnan(coverage) THEN least(greatest(coverage, 0), 100) END AS coverage
    FROM coverage_updates
    WHERE geo_group = 'COUNTRIES'
)
SELECT DISTINCT * RENAME (code AS country_code, antigen AS antigen_code)
FROM typed
WHERE COLUMNS(['code', 'year', 'antigen', 'coverage_category']) IS NOT NULL

-- The number of releases, the first value and the latest release of each figure.
SELECT
    country_code,
    year,
    antigen_code,
    coverage_category,
    count(*) AS n_versions,
    first(coverage ORDER BY released_at, update_id) AS first_coverage,
    last(coverage ORDER BY released_at, update_id) AS latest_coverage,
    last(update_id ORDER BY released_at, update_id) AS latest_update_id,
    make_timestamp(epoch_us(max(released_at))) AS latest_released_at
FROM coverage_releases
GROUP BY ALL

-- Box statistics of the drop-off per region.
WITH boxed AS (
    SELECT
        who_region,
        dropoff,
        quantile_cont(dropoff, 0.25) OVER box AS q1,
        quantile_cont(dropoff, 0.5) OVER box AS median,
        quantile_cont(dropoff, 0.75) OVER box AS q3,
        greatest(q1 - dropoff, dropoff - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM latest_dropoffs
    WHERE who_region IS NOT NULL
    WINDOW box AS (PARTITION BY who_region)
)
SELECT
    who_region,
    count(*) AS n_values,
    q1,
    median,
    q3,
    least(q1, min(dropoff) FILTER (NOT is_outlier)) AS whisker_low,
    greatest(q3, max(dropoff) FILTER (NOT is_outlier)) AS whisker_high,
    count(*) FILTER (is_outlier) AS n_outliers
FROM boxed
GROUP BY who_region, q1, median, q3

-- The median drop-off, halves to even.
SELECT
    count(*) AS n_pairs,
    round_even(round(10 * median(dropoff), 8), 0) / 10 AS global_median
FROM latest_dropoffs

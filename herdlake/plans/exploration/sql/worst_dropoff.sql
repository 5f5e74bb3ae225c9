-- The five largest drop-offs.
SELECT
    (row_number() OVER (ORDER BY dropoff DESC, country_code))::INT AS place,
    *,
    (SELECT global_median FROM dropoff_median) AS global_median
FROM latest_dropoffs
QUALIFY place <= 5
